"""Tests of source targets against iterative redistribution, and of curriculum order against the weight schedules."""

import itertools
import random
import re
from collections import Counter

import pytest

from spokehouse.llm import queries
from spokehouse.llm.mixing import (
    build_curriculum,
    compute_document_sizes,
    compute_source_targets,
)
from tests.builders import make_arrow_table, make_df
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, generate_texts_with_duplicates
from tests.support import collect_sorted_tuples

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def make_schedules_df(spark, schedules: list[tuple]):
    return spark.createDataFrame(
        schedules, "source string, schedule array<double>"
    ).coalesce(1)


def test_document_sizes_are_deduplicated_by_doc_id(spark):
    rows = [
        (1, None),
        (2, "a b\x0bc", "en", "s"),
        (2, "a b\x0bc", "en", "s"),
        (None, "a"),
        (4, "w " * 300_000),
    ]
    rows += [(3, "a", "en", "a"), (3, "a b", "en", "c"), (3, "a b", "en", "b")]
    sizes_df = compute_document_sizes(documents(spark, rows))
    assert collect_sorted_tuples(sizes_df) == [
        (1, None, 0),
        (2, "s", 2),
        (3, "b", 2),
        (4, None, 300_000),
    ]


@pytest.mark.parametrize("share", [1.0, 50.0])
def test_redistributes_excess_until_no_target_exceeds_cap(cluster, share):
    sizes = {
        "tiny": 1,
        "small": 95,
        "large": 500,
        None: 300,
        "empty": 0,
        "unlisted": 50,
        "off": 50,
    }
    schedules = [
        ("tiny", [9.0, 1.0]),
        ("small", [1.0]),
        ("large", [0.0, 2.0, 0.0]),
        (None, [2.0, None]),
        (None, [0.5]),
    ]
    schedules += [
        ("empty", [4.0]),
        ("off", [-1.0, float("nan")]),
        ("absent", [3.0]),
        ("unlisted", []),
    ]
    sizes_df = make_df(
        cluster,
        [(doc_id, *source) for doc_id, source in enumerate(sizes.items())],
        SIZES_SCHEMA,
    )
    weights = {"tiny": 5, "small": 1, "large": 1, None: 1, "empty": 4}
    actual = dict(
        collect_sorted_tuples(
            compute_source_targets(
                sizes_df, make_schedules_df(cluster, schedules), share
            ),
            "source",
            "target",
        )
    )
    assert actual == pytest.approx(
        brute_force.capped_targets(sizes, weights, share * sum(sizes.values()), 3)
    )


def test_curriculum_follows_schedules_at_every_step(cluster):
    rng = random.Random(1)
    sources = rng.choices(["fading", "rising", "late"], [8, 1.5, 2], k=3_000)
    sizes_df = make_df(
        cluster,
        [(doc_id, source, rng.randint(0, 20)) for doc_id, source in enumerate(sources)],
        SIZES_SCHEMA,
    )
    schedules = [
        ("fading", [4.0, 0.0]),
        ("rising", [0.0, 2.0]),
        ("late", [0.0, 0.0, 4.0]),
    ]
    schedule_cdfs = {
        "fading": lambda progress: 1 - (1 - progress) ** 2,
        "rising": lambda progress: progress**2,
        "late": lambda progress: max(0, 2 * progress - 1) ** 2,
    }
    targets_df = compute_source_targets(sizes_df, make_schedules_df(cluster, schedules))
    targets = dict(collect_sorted_tuples(targets_df, "source", "target"))
    samples = build_curriculum(sizes_df, targets_df).collect()

    assert [sample.position for sample in samples] == [
        0,
        *itertools.accumulate(sample.size for sample in samples),
    ][:-1]
    sampled_sizes = Counter()
    for sample in samples:
        sampled_sizes[sample.source] += sample.size
        assert all(
            abs(sampled_sizes[name] - cdf(sample.progress) * targets[name]) <= 10.001
            for name, cdf in schedule_cdfs.items()
        )
    assert sampled_sizes == pytest.approx(targets, abs=10)
    doc_counts = Counter(
        sample.doc_id for sample in samples if sample.source == "rising"
    )
    assert (
        set(doc_counts.values())
        <= {max(doc_counts.values()) - 1, max(doc_counts.values())}
        and max(doc_counts.values()) > 1
    )
    assert build_curriculum(sizes_df.repartition(5), targets_df).collect() == samples


@pytest.mark.parametrize("texts", [generate_texts_with_duplicates(14), [None, ""], []])
def test_query_assigns_source_weights_round_robin_without_python_udfs(
    spark, tmp_path, written_frames, capsys, texts
):
    sources = ["", "B", "a", "é", "￮", "\U0001f6b2", None]
    rows = [
        (doc_id, text, None, source)
        for doc_id, (text, source) in enumerate(zip(texts, itertools.cycle(sources)))
    ]
    spark.createDataFrame(make_arrow_table(rows, DOCUMENT_SCHEMA)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sizes = [len(brute_force.words(text)) for text in texts]
    totals = Counter()
    sampled_sizes = Counter()
    for size, (*_, source) in zip(sizes, rows):
        totals[source] += size
    targets = brute_force.capped_targets(
        totals, dict(zip(totals, itertools.cycle([5, 2, 1]))), sum(sizes), 3
    )

    actual = collect_sorted_tuples(queries.curriculum_mix(spark, str(tmp_path)))
    assert [row[:4] for row in actual] == [
        (doc_id, sizes[doc_id], totals[source], pytest.approx(targets[source]))
        for doc_id, *_, source in rows
    ]
    for _, size, _, _, sampled_words, source, _ in actual:
        assert sampled_words in (0, size, 2 * size, 3 * size)
        sampled_sizes[source] += sampled_words
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for size, row in zip(sizes, rows) if row[-1] == source) / 2
        )
    for df in written_frames[1:]:
        df.explain()
    assert not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD", capsys.readouterr().out
    )
