"""Property-based tests of the array helpers, minimizers and suffix sorting against pure Python references."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spokehouse.llm import fingerprints
from spokehouse.llm.batches import (
    balanced_slices,
    range_coverage_mask,
    hash_ngrams,
    ascii_lowercase,
    lengths_to_offsets,
    hash_words,
)
from spokehouse.llm.collection_bwt import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import as_batch

TEXT_PARTS = ["a", "A", "É", "é", "\x00", "abcdefgh", " ", "\n", "\x0b", "\x1c"]

hypothesis_settings = settings(
    max_examples=80,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def assert_one_to_one(items: list, hashes: np.ndarray) -> None:
    assert len(items) == len(hashes)
    assert (
        len(set(items))
        == len(set(hashes.tolist()))
        == len(set(zip(items, hashes.tolist())))
    )


@hypothesis_settings
@given(st.lists(st.lists(st.sampled_from(TEXT_PARTS)).map("".join)))
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [text.encode().lower().split() for text in texts]
    hashes = hash_words(ascii_lowercase(as_batch(texts)))
    assert hashes.lengths().tolist() == list(map(len, expected))
    assert_one_to_one(sum(expected, []), hashes.values)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 20, 100])
def test_ngram_hashes_do_not_collide_on_small_alphabet(size):
    symbols = np.random.default_rng(size).integers(0, 3, 50_000, np.uint8)
    assert_one_to_one(
        brute_force.windows(symbols.tobytes(), size), hash_ngrams(symbols, size)
    )
    assert [len(hash_ngrams(symbols[:length], size)) for length in range(size + 1)] == [
        0
    ] * size + [1]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 6))))
def test_coverage_mask_handles_overlapping_ranges(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = {
        position for start, length in spans for position in range(start, start + length)
    }
    assert (
        set(np.flatnonzero(range_coverage_mask(26, starts, starts + lengths)))
        == expected
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_balanced_slices_cover_each_row_once_with_bounded_size(sizes, limit):
    chunks = [
        sizes[row_slice]
        for row_slice in balanced_slices(
            lengths_to_offsets(np.array(sizes, np.int64)), limit
        )
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) <= limit for chunk in chunks)


@hypothesis_settings
@given(st.lists(st.text("ab", max_size=40)), st.integers(1, 5), st.integers(0, 6))
def test_groups_cover_each_window_once_and_equal_windows_share_minimizer(
    monkeypatch, texts, minimizer_size, extra_size
):
    monkeypatch.setattr(fingerprints, "_WINDOWS_AT_ONCE", 7)
    batch = as_batch(texts)
    window_size = minimizer_size + extra_size
    actual = [[] for _ in texts]
    minimizers_by_window = defaultdict(set)
    for row, first, count, minimizer_pos, key in zip(
        *fingerprints.group_windows_by_minimizer(batch, window_size, minimizer_size)
    ):
        for start in range(first, first + count):
            actual[row].append(
                batch.values[start : start + window_size].tobytes().decode()
            )
            minimizers_by_window[actual[row][-1]].add((minimizer_pos - start, key))
    assert actual == [brute_force.windows(text, window_size) for text in texts]
    assert all(len(minimizers) == 1 for minimizers in minimizers_by_window.values())


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=9), min_size=1, max_size=9),
    st.sampled_from([1, 4, 1000]),
)
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path, strings, rows_per_block):
    symbols = [0, *(symbol for string in strings for symbol in (*string, 0))]
    suffixes = sorted(
        (symbols[start : symbols.index(0, start)], start)
        for start in range(1, len(symbols))
    )
    previous_suffixes = [[], *(suffix for suffix, _ in suffixes)]
    expected = [
        (symbols[start - 1], start, len(os.path.commonprefix([suffix, previous])))
        for (suffix, start), previous in zip(suffixes, previous_suffixes)
    ]
    assert (
        sort_suffixes(
            np.array(symbols, np.int32), str(tmp_path), rows_per_block
        ).tolist()
        == expected
    )
    assert not list(tmp_path.iterdir())
