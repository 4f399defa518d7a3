"""Test suffix arrays, tokenization and LZ factorization against pure-Python references."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchcast.llm import arrays
from matchcast.llm.rlz_dedup import ReferenceBlock
from matchcast.llm.suffix_arrays import build_lcp_array, build_suffix_array
from matchcast.llm.texts import TextBatch
from tests.llm.corpus import split_words


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=200),
    st.sampled_from([None, 1, 3, 8, 21]),
    st.sampled_from([np.uint8, np.uint32, np.int64]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(values, depth, dtype):
    symbols = np.array(values, dtype)
    sorted_suffixes = sorted(
        (values[start:][:depth], start) for start in range(len(values))
    )
    suffix_array = build_suffix_array(symbols, depth)
    assert suffix_array.tolist() == [start for _, start in sorted_suffixes]
    adjacent_pairs = zip([([], 0), *sorted_suffixes], sorted_suffixes)
    expected = [
        len(commonprefix([left, right])) for (left, _), (right, _) in adjacent_pairs
    ]
    assert build_lcp_array(symbols, suffix_array, depth).tolist() == expected


def test_handles_long_run_of_identical_symbols():
    size = 300_000
    suffix_array = build_suffix_array(np.zeros(size, np.uint8))
    assert (suffix_array == np.arange(size)[::-1]).all()
    assert (
        build_lcp_array(np.zeros(size, np.uint8), suffix_array) == np.arange(size)
    ).all()


def test_sort_is_stable_for_keys_too_wide_to_pack():
    keys, indices = arrays.sort_with_indices(np.array([2**63, 5, 2**63, 1], np.uint64))
    assert keys.tolist() == [1, 5, 2**63, 2**63] and indices.tolist() == [3, 1, 0, 2]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é \n\t\xa0", max_size=40), max_size=6))
def test_word_ids_and_hashes_map_one_to_one_to_words(texts):
    words = TextBatch.of(pa.array(["cut off", *texts], pa.string())[1:]).split()
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts().tolist() == [len(split_words(text)) for text in texts]
    assert [word.decode() for word in words.encoded().to_pylist()] == expected
    for keys in (words.ids().tolist(), words.hashes().tolist()):
        assert len(set(zip(keys, expected))) == len(set(keys)) == len(set(expected))


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=30), min_size=1, max_size=5))
def test_factors_are_longest_previous_matches(passages):
    block = ReferenceBlock(
        TextBatch.of(pa.array([" ".join(text) for text in passages])).split()
    )
    suffixes = [text[start:] for text in passages for start in range(len(text))]
    expected, cursor = [], 0
    while cursor < len(suffixes):
        match_lengths = (
            len(commonprefix([suffixes[cursor], other])) for other in suffixes[:cursor]
        )
        expected.append((cursor, max(match_lengths, default=0)))
        cursor += max(expected[-1][1], 1)
    assert sorted(zip(*(column.tolist() for column in block.factors()))) == expected
