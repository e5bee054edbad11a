"""End-to-end CLI tests, from file ingestion to dashboard output."""

import json
import re
from pathlib import Path

import pytest

from lendmill.cli import build_parser, main
from lendmill.cli.commands import COMMANDS, FAILED, INPUT_REFUSED, SUCCEEDED
from lendmill.plans.catalog import QUERIES
from lendmill.sources.datasets import read_dataset
from lendmill.sources.message_log import StoredLog
from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import application, call, event, message

BATCH_LIMITS = {
    "flatten-events": 200_000,
    "track-bursts": None,
    "track-review-timeouts": None,
    "track-conversions --calls calls": None,
    "enrich-events --applications history": None,
}


@pytest.fixture
def lendmill(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda line: main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


def test_pipeline_builds_dashboard_from_input_files(spark, lendmill, tmp_path, capsys):
    samples.write_csv(
        tmp_path / "csv" / "1.csv",
        application("a"),
        application("b", decision_status="rejected"),
    )
    samples.write_lines(
        tmp_path / "jsonl" / "1.jsonl", event("a"), event("b", documents=[])
    )
    samples.write_lines(
        tmp_path / "jsonl" / "2.jsonl", event("c"), "cut off on purpose"
    )
    table_args = "--applications @marts/applications_cleaned --events @flat"

    assert lendmill("build-marts --input @csv --output @marts") == SUCCEEDED
    assert lendmill("validate-events --input @jsonl/1.jsonl") == SUCCEEDED
    assert lendmill("publish-events --input @jsonl --log @log") == INPUT_REFUSED
    assert "2.jsonl" in capsys.readouterr().out.partition("Refused files")[2]
    assert (
        lendmill("flatten-events --log @log --checkpoint @checkpoint --output @flat")
        == SUCCEEDED
    )
    assert (
        lendmill(f"export-dashboard {table_args} --output @exports --single-file")
        == SUCCEEDED
    )
    assert lendmill(f"refresh-dashboard {table_args} --output @charts") == SUCCEEDED
    charts_df = spark.read.parquet(str(tmp_path / "charts" / "dashboard_charts"))
    assert_rows_equal(
        charts_df,
        [
            ("apps_by_decision", "approved", 1.0),
            ("apps_by_decision", "rejected", 1.0),
            ("apps_by_day", "2025-03-01", 2.0),
            ("approval_pct_by_risk", "medium", 50.0),
            ("avg_amount_by_product", "cash_loan", 1000.0),
            ("apps_by_scoring_risk", "medium", 2.0),
            ("documents_by_status", "verified", 1.0),
            ("documents_by_status", None, 1.0),
        ],
    )


def test_loads_upserts_and_snapshots_calls(lendmill, tmp_path, capsys):
    samples.write_csv(tmp_path / "first" / "1.csv", call("a"))
    samples.write_csv(tmp_path / "second" / "2.csv", call("b"), call(None))
    assert lendmill("load-calls --input @first --table @calls") == SUCCEEDED
    section_titles = re.findall(r"^(\w+):$", capsys.readouterr().out, re.MULTILINE)
    assert section_titles == ["row_count", "time_range", "by_region", "by_status"]
    assert lendmill("check-calls --input @second --table @calls") == INPUT_REFUSED
    assert lendmill("upsert-calls --input @second --table @calls") == INPUT_REFUSED
    assert lendmill("profile-calls --table @calls") == SUCCEEDED
    assert lendmill("snapshot-calls --table @calls --output @copy") == SUCCEEDED
    assert capsys.readouterr().out.endswith("calls_snapshot: 2 rows\n")


def test_snapshot_verification_fails_after_table_changes(spark, lendmill, tmp_path):
    samples.write_csv(tmp_path / "first" / "1.csv", call("a"), call("b"))
    samples.write_csv(tmp_path / "second" / "2.csv", call("b", duration_sec=None))
    samples.calls(spark, call("a"), call("b")).write.parquet(str(tmp_path / "earlier"))
    assert lendmill("load-calls --input @first --table @calls") == SUCCEEDED
    assert lendmill("snapshot-calls --table @calls --output @copy") == SUCCEEDED
    assert lendmill("verify-snapshot --table @calls --snapshot @copy") == SUCCEEDED

    assert lendmill("upsert-calls --input @second --table @calls") == SUCCEEDED

    assert lendmill("verify-snapshot --table @calls --snapshot @copy") == INPUT_REFUSED
    assert (
        lendmill(
            "compare-tables --before @earlier --after @calls --key call_id --save-to @out"
        )
        == INPUT_REFUSED
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "differences")),
        [("b", "updated", "duration_sec")],
    )


def test_initializes_marts_from_repaired_history_and_refreshes_incrementally(
    spark, lendmill, tmp_path, capsys
):
    history_df = samples.applications(
        spark, application(), application(), application(channel="Web")
    )
    history_df.write.parquet(str(tmp_path / "history"))
    samples.write_csv(tmp_path / "in" / "1.csv", application())

    assert lendmill("repair-applications --source @history --output @lake") == SUCCEEDED
    assert (
        lendmill(
            "start-marts --source @lake/applications_repaired --output @m --marts agg_by_channel"
        )
        == SUCCEEDED
    )
    assert lendmill("refresh-marts --input @in --output @m") == SUCCEEDED

    assert re.search(r"web *\|false *\|4 ", capsys.readouterr().out)
    assert not (tmp_path / "m" / "agg_by_day").exists()


def test_detects_missing_messages_and_recovers_dead_letters(spark, lendmill, tmp_path):
    messages = message(0, event("a")), message(5, event("b", loan={"amount": "7"}))
    StoredLog(spark, str(tmp_path / "log")).append(samples.messages(spark, *messages))
    assert (
        lendmill("flatten-with-receipts --log @log --checkpoint @first --output @whole")
        == SUCCEEDED
    )
    assert (
        lendmill("route-dead-letters --log @log --checkpoint @second --output @routed")
        == SUCCEEDED
    )

    assert lendmill("list-holes --receipts @whole") == INPUT_REFUSED
    assert lendmill("audit-events --log @log --events @whole/flat") == SUCCEEDED
    assert lendmill("audit-events --log @log --events @routed/flat") == INPUT_REFUSED
    assert lendmill("recover-dead-letters --routed @routed") == SUCCEEDED

    recovered_df = spark.read.parquet(str(tmp_path / "routed" / "recovered"))
    assert_rows_equal(recovered_df.select("application_id", "loan_amount"), [("b", 7)])


def test_named_queries_resolve_tables_from_manifest(spark, lendmill, tmp_path, capsys):
    samples.write_csv(tmp_path / "in" / "1.csv", call("a"))
    assert lendmill("load-calls --input @in --table @calls") == SUCCEEDED
    samples.applications(spark, application()).selectExpr(
        "1 AS extra", "*"
    ).createOrReplaceTempView("history")
    (tmp_path / "lake.json").write_text(
        json.dumps({"calls": str(tmp_path / "calls"), "applications": "table:history"})
    )

    assert (
        lendmill(
            "query call_to_application_attribution --data @lake.json --save-to @out"
        )
        == SUCCEEDED
    )
    assert lendmill("query applications_latest_version --data @lake.json") == SUCCEEDED
    assert lendmill("query documents_by_status --data @lake.json") == FAILED

    assert "loan_messages" in capsys.readouterr().err
    attribution_df = spark.read.parquet(
        str(tmp_path / "out" / "call_to_application_attribution")
    )
    assert_rows_equal(
        attribution_df.select("application_id", "call_id"), [("app_1", "a")]
    )


@pytest.mark.parametrize(
    ("kind", "table", "sound"),
    [
        ("approval", "applications", "probability BETWEEN 0 AND 1"),
        ("processing-time", "applications", "predicted_sec > 0"),
        (
            "review-outcome",
            "loan_messages",
            "probability BETWEEN 0 AND 1 AND last_status = 'manual_review'",
        ),
        ("call-interest", "calls", "probability BETWEEN 0 AND 1"),
    ],
)
def test_saved_model_scores_table_and_cannot_be_overwritten(
    spark, lendmill, small_dir, tmp_path, kind, table, sound
):
    model_args = f"--kind {kind} --source {small_dir}/{table}.parquet --model @model"
    assert lendmill(f"apply-model {model_args} --output @out") == FAILED
    assert lendmill(f"train-model {model_args}") == SUCCEEDED
    assert lendmill(f"train-model {model_args}") == FAILED
    assert lendmill(f"apply-model {model_args} --output @out") == SUCCEEDED
    scored_df = spark.read.parquet(str(tmp_path / "out" / "scored"))
    assert scored_df.filter(sound).count() == scored_df.count() > 0


def test_streaming_single_file_log_respects_batch_limit(
    spark, lendmill, awkward_dir, tmp_path
):
    log_args = f"--log {awkward_dir}/loan_messages.parquet"
    assert (
        lendmill(
            f"flatten-with-receipts {log_args} --checkpoint @run --output @out --max-messages 250"
        )
        == SUCCEEDED
    )
    receipts_df = spark.read.parquet(str(tmp_path / "out" / "receipts"))
    batch_sizes = [
        size for _, size in receipts_df.groupBy("batch_no").count().collect()
    ]
    assert sum(batch_sizes) == 440 and max(batch_sizes) <= 250


def test_resumed_publish_reports_total_and_upgrade_backfills_table(
    spark, lendmill, tmp_path, capsys
):
    samples.write_lines(
        tmp_path / "in" / "1.jsonl",
        *[event(submitted_at="01.03.2025 00:00", version=2)] * 3,
    )
    stream_args = "--log @log --checkpoint @run --output @flat --time-format dd.MM.yyyy_HH:mm".split()
    stream_args = [
        arg.replace("_", " ").replace("@", f"{tmp_path}/") for arg in stream_args
    ]

    assert lendmill("publish-events --input @in --log @log --last-line 1") == SUCCEEDED
    assert main(["flatten-events", *stream_args]) == SUCCEEDED
    assert lendmill("publish-events --input @in --log @log --resume") == SUCCEEDED
    assert capsys.readouterr().out.endswith(
        "Published 3 events, 0.00 MiB, to loan-events\n"
    )
    assert (
        main(["upgrade-events", *stream_args, "--fields", "version=version:int"])
        == SUCCEEDED
    )

    upgraded_df = read_dataset(spark, str(tmp_path / "flat")).select(
        "submitted_at", "version", "backfilled"
    )
    assert_rows_equal(
        upgraded_df,
        [
            (samples.timestamp_at(0), 2, backfilled)
            for backfilled in (True, False, False)
        ],
    )


def test_build_marts_applies_custom_csv_options(spark, lendmill, tmp_path):
    samples.write_lines(
        tmp_path / "in" / "1.csv",
        "header",
        samples.csv_line(application()).replace(",", ";"),
    )
    assert (
        lendmill(
            "build-marts --input @in --output @out --csv-option sep=; --csv-option nullValue=web"
        )
        == SUCCEEDED
    )
    cleaned_df = spark.read.parquet(str(tmp_path / "out" / "applications_cleaned"))
    assert_rows_equal(cleaned_df.select("application_id", "channel"), [("app_1", None)])


def test_lists_named_queries_and_saves_query_result(
    spark, lendmill, awkward_dir, tmp_path, capsys
):
    assert lendmill("list-queries") == SUCCEEDED
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert (
        lendmill(f"query calls_row_count --data {awkward_dir} --save-to @out")
        == SUCCEEDED
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "calls_row_count")), [(400,)]
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("build-marts --input @absent --output @out", "does not exist"),
        ("verify-snapshot --table @calls --snapshot @absent", "no snapshot"),
        ("build-marts --input @in --output @in/out", "overlaps"),
        ("screen-applications --input @in --output @in", "overlaps"),
        ("refresh-marts --input @in --output @in/out", "overlaps"),
        ("merge-applications --input @in --table @in/current", "overlaps"),
        ("load-calls --input @in --table @in/calls", "overlaps"),
        ("upsert-calls --input @in --table @in/calls", "overlaps"),
        (
            "ingest-applications --landing @in --checkpoint @in/checkpoint --output @out",
            "overlaps",
        ),
        ("refresh-marts --input @in --output @absent", "not been started"),
        ("upsert-calls --input @in --table table:absent", "no table"),
        ("list-holes --receipts table:calls", "not the catalog table"),
        (
            "purge-customers --applications @a --calls @o/calls --events @e --cutoff 2025-04-01 --output @o",
            "overlaps",
        ),
        ("list-holes --receipts @absent", "no receipts"),
        ("audit-events --log @absent --events @flat", "no message log"),
        ("query calls_row_count --data @absent.json", "does not exist"),
        ("publish-events --input @in", "either --log or --bootstrap-servers"),
        (
            "publish-events --input @in --bootstrap-servers broker.invalid:9091",
            "LENDMILL_KAFKA_USERNAME",
        ),
        (
            "snapshot-calls --table calls --jdbc-url jdbc:example: --output @out",
            "LENDMILL_DATABASE_USERNAME",
        ),
    ],
)
def test_invalid_usage_fails_with_error_message(lendmill, capsys, line, complaint):
    assert lendmill(line) == FAILED
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("name", COMMANDS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert f"lendmill {name}" in capsys.readouterr().out


@pytest.mark.parametrize(("job", "cap"), BATCH_LIMITS.items())
def test_max_messages_has_per_job_default_and_can_be_overridden(job, cap):
    argv = [*job.split(), "--checkpoint", "checkpoint", "--output", "output"]
    assert build_parser().parse_args(argv).max_messages == cap
    assert build_parser().parse_args([*argv, "--max-messages", "5"]).max_messages == 5


def test_table_overwrite_retains_previous_data_directory(
    lendmill, awkward_dir, tmp_path
):
    for _ in range(2):
        assert (
            lendmill(
                f"store-applications --source {awkward_dir}/applications.parquet --table @current"
            )
            == SUCCEEDED
        )
    assert len(list((tmp_path / "current" / "data").iterdir())) == 2


def test_list_queries_shows_full_description_and_suggests_close_matches(
    lendmill, capsys
):
    assert lendmill("list-queries risk_band") == SUCCEEDED
    assert "from 720" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        lendmill("list-queries risk_bands")
    assert "closest names are risk_band" in capsys.readouterr().err


def test_readme_job_list_matches_registered_commands():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    jobs_section = readme.partition("## Jobs")[2].partition("\n## ")[0]
    first_column = "".join(re.findall(r"^\|([^|]+)\|", jobs_section, re.MULTILINE))
    assert set(re.findall("`(.+?)`", first_column)) == set(COMMANDS)
