"""Tests for the jobs that load, upsert and snapshot the calls table."""

import csv

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from lendmill import schemas, storage
from lendmill.jobs import calls as jobs
from lendmill.operators import calls
from lendmill.operators.rows import union_all
from lendmill.sources import datasets
from lendmill.sources.database import DatabaseTable, compute_split_points
from lendmill.sources.login import Login
from tests import samples
from tests.compare import assert_rows_equal, assert_results_equal
from tests.samples import call, write_csv
from tests.stops import stopped

# Dummy credentials; the tests never connect to this database.
DATABASE = {
    "url": "jdbc:example://calls.invalid/db",
    "name": "calls",
    "key": "call_id",
    "login": Login("etl", "pw"),
}


def test_load_rejects_entire_file_with_null_or_duplicate_keys(spark, tmp_path):
    input_dir = tmp_path / "in"
    table_path = str(tmp_path / "calls")
    write_csv(input_dir / "1.csv", call("a"), call("b"))
    write_csv(input_dir / "2.csv", call("b", duration_sec=None, region_code="south"))
    write_csv(input_dir / "3.csv", call("c"), call("d"), call("d"))
    write_csv(input_dir / "4.csv", call("a", duration_sec=1), call(None))
    with stopped(storage, "create_text"):
        jobs.load(spark, str(input_dir), table_path)
    for _ in range(2):
        result = jobs.load(spark, str(input_dir), table_path)
        assert_rows_equal(
            result.table.select("call_id", "duration_sec"), [("a", 60), ("b", None)]
        )
    assert_rows_equal(
        result.refused_files,
        [("3.csv", 0, 1, "repeated_key"), ("4.csv", 1, 0, "null_key")],
    )
    assert_rows_equal(
        result.profile.select(
            "section",
            "rows_count",
            "max_call_time",
            "region_code",
            "calls_count",
            "avg_duration_sec",
        ),
        [
            ("row_count", 2, None, None, None, None),
            ("time_range", None, samples.csv_timestamp(0), None, None, None),
            ("by_region", None, None, "north", 1, None),
            ("by_region", None, None, "south", 1, None),
            ("by_status", None, None, None, 2, 60.0),
        ],
    )


def test_catalog_load_is_atomic_and_queryable_with_sql(spark, tmp_path):
    jobs.load(
        spark,
        write_csv(tmp_path / "first" / "1.csv", call("a"), call("b")),
        "table:loaded_calls",
    )
    updates = call("b", region_code="south", call_time=samples.csv_timestamp(9)), call(
        "c", duration_sec=0
    )
    input_dir = write_csv(tmp_path / "second" / "2.csv", *updates)
    # Fail after the third write. The order is: records, rejected files, new table data.
    with stopped(DataFrameWriter, "parquet", at_call=3, after=True):
        jobs.load(spark, input_dir, "table:loaded_calls")
    assert_results_equal(
        spark.table("loaded_calls"), samples.calls(spark, call("a"), call("b"))
    )

    jobs.load(spark, input_dir, "table:loaded_calls")

    checks = {
        "SELECT count(*) FROM loaded_calls": [(3,)],
        "SELECT call_id FROM loaded_calls LIMIT 10": [("a",), ("b",), ("c",)],
        "SELECT min(call_time), max(call_time) FROM loaded_calls": [
            (samples.csv_timestamp(0), samples.csv_timestamp(9))
        ],
        "SELECT region_code, count(*) FROM loaded_calls GROUP BY 1": [
            ("north", 2),
            ("south", 1),
        ],
        "SELECT call_status, count(*), avg(duration_sec) FROM loaded_calls GROUP BY 1": [
            ("answered", 3, 40.0)
        ],
    }
    for sql, expected in checks.items():
        assert_rows_equal(spark.newSession().sql(sql), expected)
    assert (
        jobs.upsert(spark, input_dir, "table:loaded_calls")
        .table.filter("change_type = 'unchanged'")
        .count()
        == 3
    )


def test_overwrite_rejects_unsupported_catalog_table(spark):
    calls_df = samples.calls(spark, call("a"))
    calls_df.write.saveAsTable("calls_as_json", format="json")
    with pytest.raises(ValueError, match="not a plain"):
        jobs.overwrite_table(calls_df, "table:calls_as_json")


def test_profile_uses_single_scan_and_matches_individual_checks(
    spark, awkward_dir, capsys
):
    calls_df = spark.read.parquet(f"{awkward_dir}/calls.parquet")
    calls.build_load_profile(calls_df).explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    for name, section_df in calls.split_profile(
        calls.build_load_profile(calls_df), calls_df
    ).items():
        assert_results_equal(section_df, calls.LOAD_CHECKS[name](calls_df))


@pytest.mark.parametrize("keys", [("a", None), ("a", "a")], ids=["null", "repeated"])
def test_overwrite_rejects_null_or_duplicate_keys(spark, tmp_path, keys):
    with pytest.raises(ValueError, match="filled and unique"):
        jobs.overwrite_table(
            samples.calls(spark, *map(call, keys)), str(tmp_path / "calls")
        )
    assert not (tmp_path / "calls").exists()


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "calls")
    initial_df = samples.calls(spark, call("a"), call("b", region_code=""), call("c"))
    jobs.overwrite_table(initial_df, table_path)
    rows = (
        call("a", duration_sec=1),
        call("a"),
        call("b", region_code=None),
        call("d"),
        call(None),
    )
    input_dir = write_csv(tmp_path / "in" / "1.csv", *rows)
    with stopped(storage, "create_text"):
        jobs.upsert(spark, input_dir, table_path)
    assert_results_equal(datasets.read_dataset(spark, table_path), initial_df)

    first_run = jobs.upsert(spark, input_dir, table_path)
    second_run = jobs.upsert(spark, input_dir, table_path)
    expected_changes = [
        ("a", "unchanged"),
        ("b", "updated"),
        ("c", "unchanged"),
        ("d", "inserted"),
    ]
    assert_rows_equal(
        first_run.table.select("call_id", "change_type"), expected_changes
    )
    assert_rows_equal(
        first_run.quarantine.select("file_name", "line_no"), [("1.csv", 6)]
    )
    assert_results_equal(
        second_run.table.filter("change_type = 'unchanged'").drop("change_type"),
        first_run.table.drop("change_type"),
    )


def test_snapshot_is_lossless_and_readable_as_standard_csv(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "NULL",
        "null",
        '"',
        '""',
        'a"b',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        " x ",
        "\t",
        "#",
        "é💶",
    ]
    texts += [
        "\n",
        "a\nb",
        "\r",
        "a\r\nb",
        "a\n\n",
        "\x00",
        "a\x00b",
        "﻿a",
        "x" * 100_000,
        "call_id",
    ]
    rows = [
        call(f"{text}{i}", call_time=text, client_response=text)
        for i, text in enumerate(texts)
    ]
    rows += [
        call(key, **dict.fromkeys(schemas.CALL.names[1:]))
        for key in ("", " ", "call_id")
    ]
    table_path = str(tmp_path / "calls")
    output_dir = str(tmp_path / "out")
    jobs.overwrite_table(samples.calls(spark, call("replaced")), table_path)
    jobs.snapshot(spark, table_path, output_dir)
    stored_df = jobs.overwrite_table(samples.calls(spark, *rows), table_path)

    assert_results_equal(jobs.snapshot(spark, table_path, output_dir), stored_df)
    records = []
    for path in (tmp_path / "out" / jobs.SNAPSHOT).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    expected_times = {row["call_id"]: row["call_time"] or "" for row in rows}
    assert {
        record["call_id"]: record["call_time"] for record in records
    } == expected_times


def test_snapshot_supports_catalog_table(spark, tmp_path):
    calls_df = samples.calls(spark, call("a"), call("b"))
    calls_df.select(*reversed(calls_df.columns)).createOrReplaceTempView("calls_view")
    assert_results_equal(
        jobs.snapshot(spark, "table:calls_view", str(tmp_path)), calls_df
    )


def test_snapshot_rejects_output_overlapping_source(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        jobs.snapshot(spark, str(tmp_path / jobs.SNAPSHOT), str(tmp_path))


@pytest.mark.parametrize("split_at", [(), ("b",), ("a", "c", "x")])
def test_each_row_matches_exactly_one_jdbc_partition_predicate(spark, split_at):
    keys = [None, "", "a", "b", "bb", "c", "z"]
    keys_df = spark.createDataFrame([(key,) for key in keys], "call_id string")
    predicates = DatabaseTable(**DATABASE, split_at=split_at).key_ranges()
    assert len(predicates) == len(split_at) + 1
    match_count_expr = " + ".join(f"if({predicate}, 1, 0)" for predicate in predicates)
    assert_rows_equal(
        keys_df.selectExpr("call_id", match_count_expr), [(key, 1) for key in keys]
    )


def test_jdbc_split_points_are_escaped_and_must_be_ascending():
    assert (
        DatabaseTable(**DATABASE, split_at=["o'c"]).key_ranges()[-1]
        == "call_id >= 'o''c'"
    )
    with pytest.raises(ValueError, match="ascend"):
        DatabaseTable(**DATABASE, split_at=["b", "a"]).key_ranges()


@pytest.mark.parametrize(
    "span",
    [("a", "a"), ("", "z"), ("call_9", "call_x"), ("call_", "call_7"), ("1é", "2")],
)
def test_computed_split_points_are_ascending_for_any_key_bounds(span):
    assert (
        len(
            DatabaseTable(
                **DATABASE, split_at=compute_split_points(*span, ranges=4)
            ).key_ranges()
        )
        == 4
    )


def test_snapshot_reads_jdbc_table_in_balanced_partitions(spark, monkeypatch, tmp_path):
    calls_df = samples.calls(spark, *(call(f"call_{i:09}") for i in range(900, 1300)))
    calls_df.createOrReplaceTempView(DATABASE["name"])
    partition_sizes = []

    def fake_jdbc(reader, url, table, properties, predicates=()):
        source_df = spark.sql(f"SELECT * FROM {table}")
        partition_sizes.extend(
            source_df.filter(predicate).count() for predicate in predicates
        )
        return union_all(map(source_df.where, predicates)) if predicates else source_df

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)

    assert_results_equal(
        jobs.snapshot(spark, DatabaseTable(**DATABASE), str(tmp_path)), calls_df
    )
    assert partition_sizes == [100] * 4
