"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from matchcast.operators.frames import create_local_dataframe

SYLLABLES = "ba de ki lo mu na pe ri so tu vé zö".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words that rarely repeat, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, tag: str = "edit") -> str:
    """Replace the words at the given positions with ``<tag><position>``."""
    words = split_words(text)
    return " ".join(
        f"{tag}{i}" if i in positions else word for i, word in enumerate(words)
    )


def generate_overlapping_texts(seed: int, count: int) -> list[str]:
    """Generate texts that mix random words with random substrings of a few shared passages."""
    rng = random.Random(seed)
    shared_passages = [generate_text(seed * 100 + i, 70) for i in range(4)]
    shared_passages += ["na " * 90, "ki lo\nmu " * 30, "\0" * 120]

    def generate_segment() -> str:
        if rng.random() < 0.4:
            return generate_text(rng.getrandbits(32), rng.randint(0, 30))
        passage = rng.choice(shared_passages)
        start = rng.randrange(len(passage) // 2)
        return passage[start : start + rng.randint(30, 400)]

    return [
        rng.choice(" \n").join(generate_segment() for _ in range(rng.randint(0, 5)))
        for _ in range(count)
    ]


def create_documents_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create a repartitioned DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def read_stored_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
