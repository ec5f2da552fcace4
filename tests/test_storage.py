"""Tests for publishing warehouse tables and writing CSV files."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokehouse.session import run_concurrently
from spokehouse.storage import upserts
from spokehouse.storage.csv_files import read_csv_file, write_csv_file
from spokehouse.storage.paths import SharedPath
from spokehouse.storage.scratch import SHARED_FOLDER_SETTING, materialize, release
from spokehouse.storage.upserts import upsert
from spokehouse.storage.warehouse import ConcurrentUpdate, Warehouse
from tests.builders import make_df
from tests.support import collect_sorted_tuples


def test_multi_table_update_is_atomic(spark, warehouse):
    original_df = warehouse.store("a", spark.range(1))
    with pytest.raises(InterruptedError), warehouse.update() as update:
        update.replace("a", spark.range(2))
        update.replace("b", spark.range(2))
        raise InterruptedError
    assert warehouse.read("a").count() == 1
    with pytest.raises(LookupError, match="No table b"):
        warehouse.read("b")

    Warehouse(spark, warehouse.root).store("a", spark.range(3))
    assert (warehouse.read("a").count(), original_df.count()) == (3, 1)
    assert len(warehouse.unused_folders()) == 3


def test_non_conflicting_concurrent_updates_both_commit(spark, warehouse):
    warehouse.store("a.log", spark.range(1))
    slow_update = warehouse.begin()
    slow_update.append("b", spark.range(2))
    slow_update.replace("c", spark.range(3))
    slow_update.stream_batches["slow"] = 0
    with warehouse.update() as fast_update:
        for table in ("a", "c", "c.log"):
            fast_update.replace(table, spark.range(1))
        fast_update.stream_batches["fast"] = 5
    slow_update.publish()
    snapshot = warehouse.current()
    assert {name: snapshot.read(name).count() for name in snapshot.tables} == {
        "a": 1,
        "b": 2,
        "c": 3,
    }
    assert snapshot.stream_batches == {"slow": 0, "fast": 5}


def test_threads_sharing_a_warehouse_see_latest_version(spark, warehouse):
    for version in range(1, 11):
        Warehouse(spark, warehouse.root).begin().publish()
        assert (
            run_concurrently(spark, lambda _: warehouse.current().number, range(8))
            == [version] * 8
        )


def test_update_fails_on_concurrent_write_conflict(spark, warehouse):
    warehouse.store("a", spark.range(5))
    append_update = warehouse.begin()
    replace_update = warehouse.begin()
    append_update.append("a", spark.range(2))
    replace_update.replace("a", replace_update.read("a").where("id > 2"))
    warehouse.store("a", spark.range(1))
    for update in (append_update, replace_update):
        with pytest.raises(ConcurrentUpdate):
            update.publish()
    assert warehouse.read("a").count() == 1


def test_partitions_preserve_special_values_and_are_overwritten_individually(
    spark, warehouse
):
    partition_values = ["", " 202501", "000007", "202501", "a/b=c%20*", "null", "März"]
    schema = "month string, n bigint"
    assert collect_sorted_tuples(
        warehouse.store(
            "t",
            make_df(spark, [(value, 1) for value in partition_values], schema),
            "month",
        ),
        "month",
    ) == [(value,) for value in sorted(partition_values)]
    with warehouse.update() as update:
        update.append(
            "t",
            make_df(spark, [("", 2)], schema),
            "month",
            replacing=["", "a/b=c%20*", "null", "März"],
        )
    assert collect_sorted_tuples(warehouse.read("t")) == [
        ("", 2),
        (" 202501", 1),
        ("000007", 1),
        ("202501", 1),
    ]
    assert collect_sorted_tuples(
        warehouse.current().read("t", ["000007", "absent"])
    ) == [("000007", 1)]
    assert len(warehouse.unused_folders()) == 4


def test_empty_table_preserves_schema(spark, warehouse):
    stored_df = warehouse.store(
        "t", make_df(spark, [], "month string, n bigint"), "month"
    )
    assert (stored_df.dtypes, stored_df.count()) == (
        [("month", "string"), ("n", "bigint")],
        0,
    )


def test_append_rejects_schema_or_partitioning_mismatch(spark, warehouse):
    warehouse.store("t", spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        warehouse.begin().append("t", spark.range(1).toDF("other"))
    with pytest.raises(ValueError, match="partitioned"):
        warehouse.begin().append("t", spark.range(1), F.col("id") % 2)


def test_replacing_table_drops_its_auxiliary_tables(spark, warehouse):
    warehouse.store("t.log", spark.range(1))
    warehouse.store("t", spark.range(1))
    assert set(warehouse.current().tables) == {"t"}


def test_compaction_merges_only_consecutive_small_appends(
    spark, warehouse, monkeypatch
):
    update = warehouse.begin()
    for batch_id, months in enumerate([["a", "b"], ["a"], ["a", "b"]]):
        update.append(
            "t",
            make_df(
                spark, [(month, batch_id) for month in months], "month string, n bigint"
            ),
            "month",
        )
    with monkeypatch.context() as patch:
        patch.setattr("spokehouse.storage.warehouse._SMALL_WRITE_BYTES", 10)
        update.compact("t", after=3)
    assert len(update.read("t").inputFiles()) == 5
    update.compact("t", after=3)
    assert [len(update.read("t", [month]).inputFiles()) for month in "ab"] == [1, 2]
    assert collect_sorted_tuples(update.read("t")) == [
        ("a", 0),
        ("a", 1),
        ("a", 2),
        ("b", 0),
        ("b", 2),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    def upsert_and_list_even_partition_files(rows: list[tuple]) -> set[str]:
        with warehouse.update() as update:
            changes_df = make_df(spark, rows, "key bigint, n bigint")
            upsert(
                update,
                "t",
                changes_df,
                lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
                F.col("key") % 2,
            )
        return set(warehouse.current().read("t", [0]).inputFiles())

    assert upsert_and_list_even_partition_files(
        [(1, 1), (2, 1), (3, 1)]
    ) == upsert_and_list_even_partition_files([(1, 4), (5, 1)])
    assert collect_sorted_tuples(warehouse.read("t")) == [
        (1, 5),
        (2, 1),
        (3, 1),
        (5, 1),
    ]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(shared_dir.removeprefix("file:") in file for file in files)


def test_csv_round_trip_preserves_order_and_special_characters(
    spark, tmp_path, as_on_a_cluster
):
    texts = [
        " padded ",
        'a "quoted", b',
        "two\nlines",
        "cr\r\nlf",
        "lone\rreturn",
        "back\\",
        '\\"',
        "#",
        "東口",
        None,
    ]
    rows = [(number, texts[number % len(texts)]) for number in range(200, 0, -1)]
    csv_path = tmp_path / "reports" / "r.csv"
    write_csv_file(spark.range(1), str(csv_path))
    write_csv_file(
        make_df(spark, rows, "n bigint, text string").orderBy("n"), str(csv_path)
    )

    with open(csv_path, encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["n", "text"],
            *([str(n), text or ""] for n, text in reversed(rows)),
        ]
    assert (
        collect_sorted_tuples(
            read_csv_file(spark, str(csv_path)), "record_number", "text"
        )
        == rows[::-1]
    )
    assert [path.name for path in Path(csv_path.parent).glob("[!.]*")] == ["r.csv"]


def test_empty_csv_file_includes_header(spark, tmp_path):
    write_csv_file(make_df(spark, [], "a string, b bigint"), str(tmp_path / "r.csv"))
    assert (tmp_path / "r.csv").read_text() == "a,b\n"


def test_hash_partitioned_table_is_repartitioned_as_it_grows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upserts, "_FULL_PARTITION_BYTES", 1)
    for changes_df in (spark.range(5_000), spark.range(4_999, 5_001)):
        with warehouse.update() as update:
            upserts.upsert_by_hash(
                update, "ids", changes_df, lambda df: df.distinct(), "id"
            )
    assert (
        len(warehouse.current().partitions("ids"))
        == 2 * spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_tuples(warehouse.read("ids")) == [
        (number,) for number in range(5_001)
    ]


def test_release_deletes_only_scratch_tables(spark, warehouse):
    scratch_df = materialize(spark.range(3))
    stored_df = warehouse.store("ids", spark.range(3))
    files = [SharedPath(spark, df.inputFiles()[0]) for df in (scratch_df, stored_df)]
    release(scratch_df, stored_df, scratch_df)
    assert [file.exists() for file in files] == [False, True]
