"""Line-level quality filters that remove low-quality lines and reject a document only if too little remains."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    BATCH_BYTES,
    Ragged,
    balanced_slices,
    range_coverage_mask,
    flatten_binary,
    hash_ngrams,
    non_whitespace_mask,
    duplicate_masks,
    find_word_bounds,
    hash_words,
)
from spokehouse.llm.corpus import text_bytes

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = r"[#*$%&|<>]"
# Terminal punctuation, with any closing quotes or brackets. Chinese and Japanese use no space after it.
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
# Repeated punctuation, as in "BUY!!" or "cheap$$$".
REPEATED_PUNCTUATION = r"[!?#*$%&]{2,}"
# Separators between menu or breadcrumb items.
MENU_SEPARATOR = r"\||\s[>»›·•/]\s"
# Link and button labels that appear on a line of their own.
MENU_LABELS = (
    "back to top",
    "home",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal and technical notices.
NOTICE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    "©",
)

_REPEAT_WINDOW = 3
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
    "removed_chars",
)


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for the cleaning rules. Line-level percentages are relative to the line's word count."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 50
    max_piled_percent: int = 20
    max_separator_percent: int = 15
    longest_notice_words: int = 30


def clean_lines(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Remove non-prose lines from each ``text`` and flag documents that lose too much content.

    A non-blank line is removed and counted under the first of these rules that applies:

    - navigation: it is a menu label, or has at least two menu separators and too many for its word count;
    - boilerplate: it is short and contains a notice phrase, or it duplicates an earlier line of the text;
    - punctuation: it has no terminal punctuation anywhere, or too much repeated punctuation for its word count.

    Adds ``clean_text``, the number of lines removed per rule (``n_navigation_lines`` etc.), the number of
    code points in their words (``removed_chars``), and these metrics of the original text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words covered by repeated
    trigrams). ``base_failed`` is true if the original has too few words or too many repeated ones.
    ``kept`` is true if it passes both checks and has not lost too large a share of its ``word_chars``.

    Each row is processed independently and in full, with no shuffle. Duplicate rows are preserved, and
    empty input produces empty output. A null text is treated as empty and therefore rejected. A value
    exactly at a threshold passes. Other columns pass through unchanged, including nulls, unless an
    output column of the same name overwrites them.
    """
    counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)

    @F.arrow_udf(f"{counts_schema}, clean_text string")
    def clean_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slices = balanced_slices(flatten_binary(batch).offsets, BATCH_BYTES)
            yield pa.concat_arrays(
                [
                    _clean_and_measure(flatten_binary(batch[row_slice]), rules)
                    for row_slice in slices
                ]
            )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for filters on its result.
    cleaned = docs.withColumn(
        "clean_text", clean_text_udf.asNondeterministic()(text_bytes())
    )
    with_metrics = cleaned.withColumns(
        {name: F.col("clean_text")[name] for name in ("clean_text", *_COUNT_COLUMNS)}
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    exceeds_max_loss = 100 * F.col("removed_chars") > rules.max_loss_percent * F.col(
        "word_chars"
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_max_loss}
    )


def _clean_and_measure(text: Ragged, rules: CleaningRules) -> pa.StructArray:
    data = text.values
    word_bounds = find_word_bounds(text)
    lines = Ragged(
        data, np.union1d(text.offsets, np.flatnonzero(data == ord("\n")) + 1)
    )
    line_strings = lines.as_binary().view(pa.string())
    word_counts = Ragged(
        np.diff(np.searchsorted(word_bounds[0].values, lines.offsets)),
        lines.offsets.searchsorted(text.offsets),
    )
    char_counts = Ragged(
        non_whitespace_mask(data) & (data & 0xC0 != 0x80), lines.offsets
    ).sums()
    is_duplicate = _duplicate_line_mask(line_strings, word_counts.owners()) & (
        word_counts.values > 0
    )

    line_metrics = {
        "n_words": word_counts.values,
        "word_chars": char_counts,
        "n_dup_lines": is_duplicate,
    }
    is_removed = np.zeros(len(line_strings), bool)
    for rule, fails_rule in _evaluate_line_rules(
        line_strings, word_counts.values, is_duplicate, rules
    ).items():
        line_metrics[f"n_{rule}_lines"] = fails_rule & ~is_removed
        is_removed |= fails_rule
    line_metrics |= {
        "removed_chars": char_counts * is_removed,
        "n_symbols": _count(line_strings, SYMBOLS),
    }

    doc_metrics = {
        name: Ragged(values, word_counts.offsets).sums()
        for name, values in line_metrics.items()
    }
    doc_metrics["n_repeat_words"] = _count_repeated_words(hash_words(text, word_bounds))
    clean_text = (
        text.where(np.repeat(~is_removed, lines.lengths()))
        .as_binary()
        .view(pa.string())
    )
    return pa.StructArray.from_arrays(
        [*(doc_metrics[name] for name in _COUNT_COLUMNS), clean_text],
        [*_COUNT_COLUMNS, "clean_text"],
    )


def _evaluate_line_rules(
    lines: pa.Array,
    word_counts: np.ndarray,
    is_duplicate: np.ndarray,
    rules: CleaningRules,
) -> dict[str, np.ndarray]:
    separator_counts = _count(lines, MENU_SEPARATOR)
    is_menu = (separator_counts >= 2) & (
        100 * separator_counts > rules.max_separator_percent * word_counts
    )
    is_label = _regex_match_mask(lines, rf"(?i)^\PL*({'|'.join(MENU_LABELS)})\PL*$")
    is_notice = word_counts <= rules.longest_notice_words
    is_notice[is_notice] = _regex_match_mask(
        lines.filter(is_notice), f"(?i){'|'.join(NOTICE_PHRASES)}"
    )
    is_noisy = (
        100 * _count(lines, REPEATED_PUNCTUATION)
        > rules.max_piled_percent * word_counts
    )
    is_fragment = (word_counts > 0) & ~_regex_match_mask(lines, SENTENCE_END)
    return {
        "navigation": is_menu | is_label,
        "boilerplate": is_notice | is_duplicate,
        "punctuation": is_noisy | is_fragment,
    }


def _regex_match_mask(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy().astype(np.int64)


def _duplicate_line_mask(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    codes = pc.ascii_rtrim(lines, "\n").dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(doc_indices * len(lines) + codes, return_index=True)[1]] = (
        False
    )
    return is_duplicate


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    doc_indices = word_hashes.owners()
    ngram_hashes = hash_ngrams(word_hashes.values, _REPEAT_WINDOW)
    starts = np.flatnonzero(
        doc_indices[: len(ngram_hashes)] == doc_indices[_REPEAT_WINDOW - 1 :]
    )
    starts = starts[
        duplicate_masks(ngram_hashes[starts] + doc_indices[starts].view(np.uint64))[0]
    ]
    return Ragged(
        range_coverage_mask(len(doc_indices), starts, starts + _REPEAT_WINDOW),
        word_hashes.offsets,
    ).sums()
