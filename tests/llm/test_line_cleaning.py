"""Tests of the text quality rules. All spam, menus and notices are synthetic."""

import random

from spokehouse.llm import queries
from spokehouse.llm.line_cleaning import clean_lines
from tests.builders import read_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    generate_prose,
    generate_texts_with_duplicates,
    with_edge_case_ids,
)
from tests.support import collect_sorted_tuples

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_quality_metrics_match_reference_on_edge_cases(cluster):
    extra_texts = [
        "a\n\na\n \n \na\r\na",
        "a\na\n",
        "<b> #1 & 100% | $*",
        "\n",
        generate_prose(random.Random(0), 400_000),
    ]
    rows = with_edge_case_ids(generate_texts_with_duplicates(11) + extra_texts)
    cleaned_df = clean_lines(documents(cluster, rows))
    actual = sorted(
        map(tuple, cleaned_df.select("doc_id", *BASE_METRIC_COLUMNS).collect()), key=str
    )
    assert actual == sorted(
        ((doc_id, *brute_force.base_quality_metrics(text)) for doc_id, text in rows),
        key=str,
    )
    assert cleaned_df.where(
        "kept and base_failed or kept is null or clean_text is null or token != 'clash'"
    ).isEmpty()


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    body = generate_prose(random.Random(1), 300).split("\n")
    valid_lines = [
        "",
        "She asked: «Why?» and left",
        "これは文です。",
        f"{body[0]} Its privacy policy is odd.",
        "Either | or.",
    ]
    navigation = [
        "Home | News | Shop | About us.",
        "Start > Bikes > Parts",
        " [Read more] ",
    ]
    boilerplate = ["This site uses COOKIES.", "© 2031 Nobody Ltd.", body[1]]
    punctuation = [
        "a heading without an end",
        "BUY!! NOW!! friends.",
        "cheap$$$ pills### here.",
    ]
    text = "\n".join([*navigation, *body, *boilerplate, *valid_lines, *punctuation])
    columns = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "kept",
        "clean_text",
    )
    expected_text = "\n".join([*body, *valid_lines, ""])
    assert collect_sorted_tuples(
        clean_lines(documents(spark, [(1, text)])), *columns
    ) == [(3, 3, 3, True, expected_text)]


def test_quality_thresholds_are_inclusive(spark):
    def make_sentence(n_words: int) -> str:
        return " ".join(f"w{i:02}" for i in range(n_words)) + "."

    texts = [
        make_sentence(50),
        make_sentence(49),
        make_sentence(50) + "\n" + "x" * 151,
        make_sentence(50) + "\n" + "x" * 152,
    ]
    texts += ["la " * 50 + make_sentence(50), "la " * 51 + make_sentence(50)]
    actual = collect_sorted_tuples(
        clean_lines(documents(spark, list(enumerate(texts)))), "doc_id", "kept"
    )
    assert [passed for _, passed in actual] == [True, False] * 3


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).collect() == []


def test_quality_filter_agrees_with_labels(spark, large_dir):
    predictions = dict(
        collect_sorted_tuples(
            queries.quality_verdicts(spark, large_dir).where("n_words >= 50"),
            "doc_id",
            "kept",
        )
    )
    labels = [
        row for row in read_rows(large_dir, "labels") if row["doc_id"] in predictions
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        matches = [
            predictions[row["doc_id"]] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert sum(matches) / len(matches) >= min_recall
