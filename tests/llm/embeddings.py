"""Helpers for building small embedding tables in tests."""

import math

from matchcast.operators.frames import create_local_dataframe

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_invalid_rows(dimension: int) -> list[tuple]:
    invalid_vectors = [
        [0.5] * (dimension - 1) + [value]
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        (-1 - i, vector, 1)
        for i, vector in enumerate([None, [], [0.25], *invalid_vectors])
    ]


def write_embeddings_table(spark, tmp_path, rows) -> str:
    """Write the rows as a multi-file ``embeddings`` table and return its parent directory."""
    create_local_dataframe(spark, rows, SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    return str(tmp_path)
