"""Tests for file deliveries, datasets, keyed tables, scratch folders and Kafka options."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lendmill import schemas, scratch, storage
from lendmill.jobs import dashboard
from lendmill.operators import applications, events
from lendmill.plans.quality import TRIAL_CSV_OPTIONS
from lendmill.sources import datasets, deliveries, kafka
from lendmill.sources.keyed_table import KeyedTable
from lendmill.sources.login import Login
from tests import samples
from tests.compare import (
    assert_rows_equal,
    assert_results_equal,
    to_rows,
    to_sorted_rows,
)
from tests.samples import write_lines

# Dummy credentials; the broker is never contacted.
LOGIN = Login('ad"min', 'back\\slash"')


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_read_lines_preserves_line_numbers_across_file_splits(
    spark, configure, tmp_path
):
    lines = [f" line {i} é," * (i % 4) for i in range(2000)]
    write_lines(tmp_path / "big file.txt", *lines)
    write_lines(tmp_path / "day=2" / "windows.txt", "a\r", "b\r")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"one\ntwo"))
    configure("spark.sql.files.maxPartitionBytes", "3000")
    result = deliveries.read_lines(spark, str(tmp_path)).select(*schemas.LINE.names)
    expected = [
        ("big file.txt", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    expected += [("day=2/windows.txt", 1, "a"), ("day=2/windows.txt", 2, "b")]
    assert_rows_equal(
        result, [*expected, ("packed.txt.gz", 1, "one"), ("packed.txt.gz", 2, "two")]
    )


def test_unpacked_part_files_match_archive_records(spark, awkward_dir, tmp_path):
    archive_path = str(Path(awkward_dir, "application_lines.parquet"))
    deliveries.unpack(
        deliveries.read_lines(spark, archive_path),
        str(tmp_path),
        headed=True,
        part_lines=9,
    )
    expected = deliveries.read_csv_records(spark, archive_path, schemas.APPLICATION)
    assert_results_equal(
        deliveries.read_csv_records(spark, str(tmp_path), schemas.APPLICATION), expected
    )


def test_unpack_preserves_special_file_names(spark, tmp_path):
    lines = [
        (name, 1, "a line")
        for name in ("", " ", "dir/a.csv", "_a.csv", ".a", "*{a}[1]", "50%25+.gz")
    ]
    deliveries.unpack(
        spark.createDataFrame(lines, schemas.LINE), str(tmp_path), headed=False
    )
    assert_rows_equal(
        deliveries.read_lines(spark, str(tmp_path)).select(*schemas.LINE.names), lines
    )


def test_csv_reader_maps_fields_by_position_and_ignores_header(spark, tmp_path):
    write_lines(
        tmp_path / "1.csv",
        "",
        "any header",
        'a," t ",,"x,""y""",,,,+5,TRUE,extra',
        "b",
        "," * 30_000,
    )
    write_lines(tmp_path / "ignored.txt", "header", "c")
    records = deliveries.read_csv_records(spark, str(tmp_path / "*.csv"), schemas.CALL)
    expected = [
        ("a", " t ", None, 'x,"y"', None, None, None, 5, True),
        ("b", *[None] * 8),
        (None,) * 9,
    ]
    assert_rows_equal(records, [("1.csv", *row) for row in expected])


def test_reader_options_apply_to_both_files_and_archives(spark, tmp_path):
    lines = ["header", ' a ," t ",unknown,"unknown","", , unknown , 5 ,true']
    archive_path = str(tmp_path / "lines.parquet")
    archive_df = spark.createDataFrame(
        [("1.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
        schemas.LINE,
    )
    archive_df.write.parquet(archive_path)
    for path in (archive_path, write_lines(tmp_path / "in" / "1.csv", *lines)):
        records = deliveries.read_csv_records(
            spark, path, schemas.CALL, TRIAL_CSV_OPTIONS
        )
        assert_rows_equal(records, [("1.csv", "a", " t ", *[None] * 5, 5, True)])


def test_balance_file_partitions_handles_skewed_file_sizes_and_restores_config(
    spark, configure, tmp_path
):
    configure("spark.sql.files.minPartitionNum", "8")
    line = samples.csv_line(samples.call())
    for i in range(24):
        write_lines(tmp_path / f"{i}.csv", "header", *[line] * (20_000 if i < 2 else 1))

    with deliveries.balance_file_partitions(spark):
        records = deliveries.read_csv_records(spark, str(tmp_path), schemas.CALL)
        partition_sizes = [
            size
            for _, size in to_sorted_rows(records.groupBy(spark_partition_id()).count())
        ]

    assert (
        sum(partition_sizes) == 40_022
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_read_dataset_merges_schemas_by_column_name(spark, tmp_path):
    make_key_value_df(spark, ("a", 1), ("a", 1)).write.mode("append").parquet(
        str(tmp_path)
    )
    spark.createDataFrame([(True, 2)], "added boolean, value int").write.mode(
        "append"
    ).parquet(str(tmp_path))
    result = datasets.read_dataset(spark, str(tmp_path)).select("key", "value", "added")
    assert_rows_equal(result, [("a", 1, None), ("a", 1, None), (None, 2, True)])


@pytest.mark.parametrize("name", ["", "absent"])
def test_read_dataset_raises_without_parquet_files(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        datasets.read_dataset(spark, str(tmp_path / name))


def test_repartitions_only_inputs_with_few_files(spark, tmp_path):
    df = spark.range(1)
    for i in range(spark.sparkContext.defaultParallelism):
        write_lines(tmp_path / "many" / f"{i}.txt", "a line")
    assert datasets.repartition_if_small(df, str(tmp_path)) is df
    assert datasets.repartition_if_small(df, str(tmp_path / "*" / "0.txt")) is not df


def test_small_input_partition_count_is_capped_on_large_cluster(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4000)
    repartitioned_df = datasets.repartition_if_small(
        spark.range(0, 5000, 1, 1), write_lines(tmp_path / "1.txt", "a line")
    )
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == 16


def test_stream_parquet_rejects_keyed_table(spark, tmp_path):
    df = make_key_value_df(spark, ("a", 1))
    KeyedTable(spark, str(tmp_path), ["key"]).replace(df)
    with pytest.raises(ValueError, match="only Parquet files"):
        datasets.stream_parquet(spark, str(tmp_path), df.schema)


def test_parse_size_handles_unit_suffixes():
    assert [storage.parse_size(text) for text in ("-1", "10485760b", "64m", "2GB")] == [
        -1,
        10 << 20,
        64 << 20,
        2 << 30,
    ]


def test_write_parquet_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    write_lines(tmp_path / "report" / "notes.txt", "keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        datasets.write_parquet(
            make_key_value_df(spark, ("a", 1)), str(tmp_path), "report"
        )
    assert (tmp_path / "report" / "notes.txt").exists()


def test_single_file_export_overwrites_previous_export(spark, tmp_path):
    cleaned_path, flat_path, output_path = (
        str(tmp_path / name) for name in ("cleaned", "flat", "exports")
    )
    df = samples.applications(
        spark, *(samples.application(f"app_{i % 5}") for i in range(9))
    )
    applications.clean(df).repartition(3).write.parquet(cleaned_path)
    events.flatten_messages(
        samples.messages(spark, samples.message(0, samples.event(), sent=0.25))
    ).write.parquet(flat_path)
    dashboard.export(spark, cleaned_path, flat_path, output_path)
    summary = dashboard.export(
        spark, cleaned_path, flat_path, output_path, single_file=True
    )

    for name, _, _, column_names, *_, size_mib in to_sorted_rows(summary):
        (file,) = (tmp_path / "exports" / name).glob("*.csv")
        assert file.read_text().splitlines()[0] == column_names
        assert size_mib * 2**20 == file.stat().st_size
    counts = summary.drop("column_names", "size_mib")
    assert_rows_equal(
        counts,
        [
            (dashboard.APPLICATIONS, 9, 20, 5, 9000.0),
            (dashboard.EVENTS, 1, 17, 1, 1000.0),
        ],
    )
    flat_events_df = spark.read.parquet(flat_path)
    assert_results_equal(
        datasets.read_csv(
            spark, f"{output_path}/{dashboard.EVENTS}", flat_events_df.schema
        ),
        flat_events_df,
    )


def test_keyed_table_applies_upserts_with_snapshot_isolation(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    initial_snapshot = table.read()
    table.upsert(make_key_value_df(spark, (None, 2), ("c", 2)), batch_no=4)
    table.upsert(
        make_key_value_df(spark, ("c", 3)),
        replacing=make_key_value_df(spark, ("a", 0), ("c", 0)),
    )
    assert_rows_equal(table.read(), [("b", 1), (None, 2), ("c", 3)])

    table.upsert(make_key_value_df(spark, ("a", None)))
    assert_rows_equal(
        KeyedTable(spark, str(tmp_path)).read(),
        [("a", None), ("b", 1), (None, 2), ("c", 3)],
    )
    assert table.holds_batch(4) and not table.holds_batch(5)
    assert_rows_equal(initial_snapshot, [("a", 1), ("b", 1), (None, 1)])


def test_small_upserts_do_not_rewrite_entire_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(
        spark.range(100_000, 150_000).selectExpr("string(id) AS key", "0 AS value")
    )
    original_files = set(table.read().inputFiles())
    table.upsert(
        make_key_value_df(spark, ("100001", 1), ("100002", 1)),
        replacing=make_key_value_df(spark, ("100003", 0)),
    )
    table.upsert(make_key_value_df(spark, ("100002", 2)))
    result = table.read().filter(col("key").between("100001", "100004"))
    assert_rows_equal(result, [("100001", 1), ("100002", 2), ("100004", 0)])
    assert (
        len(original_files) == 5
        and len(original_files - set(table.read().inputFiles())) == 1
        and table.read().count() == 49_999
    )


def test_append_compacts_files_only_after_max_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lendmill.sources.keyed_table._MAX_APPENDS", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    file_sets = []
    for i, key in enumerate("abcde"):
        table.append(make_key_value_df(spark, (key, i)), batch_no=i)
        file_sets.append(set(table.read().inputFiles()))
    assert file_sets[0] < file_sets[1] < file_sets[2] and list(map(len, file_sets)) == [
        1,
        2,
        3,
        1,
        2,
    ]
    table.upsert(make_key_value_df(spark, ("a", 9)))
    assert_rows_equal(table.read(), [("a", 9), ("b", 1), ("c", 2), ("d", 3), ("e", 4)])
    assert table.holds_batch(4) and not table.holds_batch(5)


def test_journal_finds_latest_entry_with_few_existence_checks(
    spark, tmp_path, monkeypatch
):
    exists_calls, original_exists = [], storage.exists
    monkeypatch.setattr(
        storage,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert storage.Journal(spark, str(tmp_path)).latest() == (0, "")
    for entry_no in range(1, 70):
        (tmp_path / f"{entry_no:010d}.json").write_text(str(entry_no))
        exists_calls.clear()
        assert (
            storage.Journal(spark, str(tmp_path)).latest() == (entry_no, str(entry_no))
            and len(exists_calls) <= 14
        )
    with pytest.raises(FileExistsError):
        storage.Journal(spark, str(tmp_path)).add(69, "from another job")


def test_keyed_table_rejects_key_and_schema_mismatches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(spark, str(tmp_path), ["value"])
    with pytest.raises(ValueError, match="columns"):
        table.upsert(
            make_key_value_df(spark, ("a", 1)).selectExpr(
                "key", "string(value) AS value"
            )
        )


def test_scratch_folders_use_checkpoint_dir_and_only_short_lived_ones_are_removed(
    spark,
):
    retained_dir = Path(scratch.create_scratch_folder(spark, "kept"))
    with scratch.short_lived(spark):
        temp_dir = Path(scratch.create_scratch_folder(spark, "passing"))
        assert temp_dir.is_dir()
    assert (
        retained_dir.parent
        == temp_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert retained_dir.is_dir() and not temp_dir.exists()


def test_settled_decorator_keeps_result_and_removes_intermediate_files(spark):
    intermediate_dfs = []

    @scratch.settled
    def double_ids(df):
        intermediate_dfs.append(scratch.materialize(df, "step"))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert_rows_equal(double_ids(spark.range(2)), [(0,), (2,)])
    assert not storage.exists(spark, intermediate_dfs[0].inputFiles()[0])


def test_jaas_config_escapes_backslashes_and_quotes(spark):
    options = kafka.KafkaLog(
        spark, "broker.invalid:9091", "loans", LOGIN
    ).consumer_options({"loans": {"0": 5}}, 100)
    assert options["kafka.sasl.jaas.config"].endswith(
        r' required username="ad\"min" password="back\\slash\"";'
    )
    expected = {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
        "subscribe": "loans",
        "startingOffsets": '{"loans": {"0": 5}}',
        "maxOffsetsPerTrigger": "100",
        "failOnDataLoss": "false",
    }
    assert expected.items() <= options.items()


def test_producer_options_include_retries_and_ca_certificate(spark, tmp_path):
    write_lines(tmp_path / "ca.pem", "made-up certificate")
    options = kafka.KafkaLog(
        spark, "broker.invalid:9091", "loans", LOGIN, str(tmp_path / "ca.pem")
    ).producer_options()
    expected = {
        "topic": "loans",
        "kafka.retries": "5",
        "kafka.ssl.truststore.certificates": "made-up certificate\n",
    }
    assert expected.items() <= options.items()
    with pytest.raises(FileNotFoundError):
        kafka.KafkaLog(
            spark, "broker.invalid:9091", "loans", LOGIN, str(tmp_path / "absent.pem")
        ).producer_options()


def test_kafka_records_convert_to_message_schema(spark):
    messages = samples.messages(
        spark, samples.message(7, samples.event(), partition=2, msg_key=b"loan_1")
    )
    records = messages.toDF(
        "offset", "partition", "topic", "timestamp", "timestampType", "key", "value"
    )
    assert_results_equal(
        kafka.from_kafka_records(records.select(*sorted(records.columns))), messages
    )


def test_to_kafka_records_keeps_each_key_ordered_in_one_partition(spark):
    lines = [
        (f"{i // 50}.jsonl", i % 50, f"loan_{i % 7}" if i % 3 else None, str(i))
        for i in range(150)
    ]
    df = spark.createDataFrame(
        lines[::-1],
        "file_name string, line_no long, message_key string, payload string",
    )
    records = to_rows(
        kafka.to_kafka_records(df, keep_order=True).select(
            spark_partition_id(), "key", "value"
        )
    )
    assert len(records) == len(lines)
    for key in {line[2] for line in lines} - {None}:
        assert [value for _, record_key, value in records if record_key == key] == [
            line[3] for line in lines if line[2] == key
        ]
        assert (
            len(
                {
                    partition_id
                    for partition_id, record_key, _ in records
                    if record_key == key
                }
            )
            == 1
        )


def test_login_reads_environment_and_hides_password_in_repr(monkeypatch):
    monkeypatch.setenv("SOME_USERNAME", LOGIN.username)
    with pytest.raises(ValueError, match="SOME_PASSWORD"):
        Login.from_environment("SOME")
    monkeypatch.setenv("SOME_PASSWORD", LOGIN.password)
    assert Login.from_environment("SOME") == LOGIN
    assert "slash" not in repr(LOGIN)


def test_write_parquet_preserves_column_names_that_need_quoting(spark, tmp_path):
    df = spark.sql("VALUES (1, 2, 3)").toDF("month", "a.b", "c`d")
    result = datasets.write_parquet(df, str(tmp_path), "odd", partition_by=["month"])
    assert [row.asDict() for row in result.collect()] == [
        {"month": 1, "a.b": 2, "c`d": 3}
    ]
    assert result.columns == df.columns
