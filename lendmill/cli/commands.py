"""CLI command handlers. Each passes its options to the library and prints the job's reports."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lendmill import schemas
from lendmill.cli import options
from lendmill.jobs import (
    applications,
    calls,
    dashboard,
    events,
    incremental,
    retention,
    scoring,
)
from lendmill.operators import audits, event_lines
from lendmill.operators import calls as call_checks
from lendmill.plans.catalog import QUERIES
from lendmill.scratch import materialize
from lendmill.sources import datasets
from lendmill.sources.message_log import MessageLog, StoredLog
from lendmill.streaming import ingest, patterns, state

# Exit codes; 2 is reserved for usage errors. INPUT_REFUSED means the job completed but found invalid data.
SUCCEEDED, FAILED, INPUT_REFUSED = 0, 1, 3

Job = Callable[[SparkSession, Namespace], int | None]


class Command(NamedTuple):
    """A job with its help text, supported options and command-specific defaults."""

    run: Job
    description: str
    options: tuple[str, ...]
    defaults: dict[str, object]


COMMANDS: dict[str, Command] = {}


def _register(
    source_fn: Callable,
    job: Job,
    option_names: tuple[str, ...],
    defaults: dict[str, object],
) -> None:
    description = inspect.getdoc(source_fn).replace("``", "")
    COMMANDS[source_fn.__name__.replace("_", "-")] = Command(
        job, description, option_names, defaults
    )


def _command(*option_names: str, **defaults: object) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _register(job, job, option_names, defaults)
        return job

    return register


def _show(args: Namespace, title: str, report_df: DataFrame) -> None:
    print(f"{title}:")
    report_df.show(args.show, truncate=False)


def _show_errors(args: Namespace, title: str, errors_df: DataFrame) -> int:
    if errors_df.isEmpty():
        return SUCCEEDED
    _show(args, title, errors_df)
    return INPUT_REFUSED


def _print_counts(dfs_by_name: dict[str, DataFrame]) -> None:
    for name, df in dfs_by_name.items():
        print(f"{name}: {df.count()} rows")


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return options.get_message_log(spark, args).stream(
        args.checkpoint, args.starting_offsets, args.max_messages
    )


@_command("--input", "--output", "--by-month", "--csv-option")
def build_marts(spark: SparkSession, args: Namespace) -> None:
    """Build the cleaned table and the three marts from application CSV files."""
    _print_counts(
        applications.build_marts(
            spark, args.input, args.output, args.by_month, dict(args.csv_options)
        )
    )


@_command("--input", "--output")
def screen_applications(spark: SparkSession, args: Namespace) -> int:
    """Validate application CSV files, writing valid rows and quarantining malformed lines."""
    outputs = applications.validate_applications(spark, args.input, args.output)
    _print_counts(outputs)
    return _show_errors(
        args,
        "Quarantined",
        outputs[applications.QUARANTINE].groupBy("reason", "column_name").count(),
    )


@_command("--source", "--table")
def store_applications(spark: SparkSession, args: Namespace) -> None:
    """Initialize the keyed table of current applications from historical data."""
    _print_counts(
        {
            args.table: applications.write_current_table(
                datasets.read_dataset(spark, args.source), args.table
            )
        }
    )


@_command("--input", "--table")
def merge_applications(spark: SparkSession, args: Namespace) -> None:
    """Upsert application CSV files into the table of current applications."""
    merged_df = applications.merge_deliveries(spark, args.input, args.table)
    _show(args, "Rows by origin", merged_df.groupBy("origin").count())


@_command("--source", "--output")
def repair_applications(spark: SparkSession, args: Namespace) -> None:
    """Copy the application history, normalizing nonstandard timestamps and categories."""
    repaired_df = applications.repair(spark, args.source, args.output)
    _show(
        args,
        "Rows by repair",
        repaired_df.groupBy("repaired_columns").count().orderBy("repaired_columns"),
    )


@_command("--source", "--output", "--marts")
def start_marts(spark: SparkSession, args: Namespace) -> None:
    """Initialize the incremental marts from historical data."""
    history_df = datasets.read_dataset(spark, args.source)
    _print_counts(
        incremental.initialize_marts(
            history_df, args.output, options.get_selected_marts(args)
        )
    )


@_command("--input", "--output")
def refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Add application CSV files to the incremental marts, recomputing only the affected groups."""
    for name, mart_df in incremental.refresh_marts(
        spark, args.input, args.output
    ).items():
        _show(
            args, f"Refreshed in {name}", mart_df.filter("refreshed").drop("refreshed")
        )


@_command("--landing", "--checkpoint", "--output", "--max-files")
def ingest_applications(spark: SparkSession, args: Namespace) -> None:
    """Append the application CSV files that have landed since the last run to a cleaned table."""
    ingest.ingest_application_files(
        spark, args.landing, args.checkpoint, args.output, args.max_files
    )


@_command("--input", "--table")
def check_calls(spark: SparkSession, args: Namespace) -> int:
    """Check call CSV files for primary key violations without loading them."""
    report_df = calls.check_input_keys(spark, args.input, args.table)
    return _show_errors(
        args,
        "Files that cannot be loaded",
        report_df.filter("NOT loadable").orderBy("file_name"),
    )


@_command("--input", "--table")
def load_calls(spark: SparkSession, args: Namespace) -> int:
    """Load call CSV files into the keyed table, rejecting any file that violates the primary key."""
    result = calls.load(spark, args.input, args.table)
    for title, section_df in call_checks.split_profile(
        result.profile, result.table
    ).items():
        _show(args, title, section_df)
    return _show_errors(
        args, "Refused files", result.refused_files.orderBy("file_name")
    )


@_command("--input", "--table")
def upsert_calls(spark: SparkSession, args: Namespace) -> int:
    """Upsert new and corrected calls from CSV files into the keyed table."""
    result = calls.upsert(spark, args.input, args.table)
    _show(args, "Rows by change", result.table.groupBy("change_type").count())
    return _show_errors(args, "Lines without a key", result.quarantine)


@_command("--table")
def profile_calls(spark: SparkSession, args: Namespace) -> None:
    """Print a profile of the calls table: size, first rows, time range, regions and statuses."""
    calls_df = datasets.read_dataset(spark, args.table)
    sections = call_checks.split_profile(
        materialize(call_checks.build_load_profile(calls_df), "profile"), calls_df
    )
    for title, section_df in {
        "preview": call_checks.preview(calls_df),
        **sections,
    }.items():
        _show(args, title, section_df)


@_command("--table", "--output", "--jdbc-url", "--split-at")
def snapshot_calls(spark: SparkSession, args: Namespace) -> None:
    """Export a full snapshot of the calls table as CSV."""
    _print_counts(
        {
            calls.SNAPSHOT: calls.snapshot(
                spark, options.get_calls_table(args), args.output
            )
        }
    )


@_command("--table", "--snapshot", "--jdbc-url", "--split-at")
def verify_snapshot(spark: SparkSession, args: Namespace) -> int:
    """List the calls that differ between the table and its CSV snapshot."""
    return _report_differences(
        args, calls.verify_snapshot(spark, options.get_calls_table(args), args.snapshot)
    )


@_command("--before", "--after", "--key", "--save-to")
def compare_tables(spark: SparkSession, args: Namespace) -> int:
    """List the keys that are inserted, deleted or updated between any two tables with the same columns."""
    before_df, after_df = (
        datasets.read_dataset(spark, location) for location in (args.before, args.after)
    )
    return _report_differences(
        args, audits.diff_by_key(before_df, after_df, args.key), args.save_to
    )


def _report_differences(
    args: Namespace, diff_df: DataFrame, output_dir: str | None = None
) -> int:
    diff_df = (
        datasets.write_parquet(diff_df, output_dir, "differences")
        if output_dir
        else materialize(diff_df, "differences")
    )
    _print_counts({"differences": diff_df})
    return _show_errors(args, "Differences", diff_df)


@_command("--input")
def validate_events(spark: SparkSession, args: Namespace) -> int:
    """List the invalid lines that would prevent JSON Lines files from being published."""
    invalid_df = event_lines.filter_invalid(
        events.read_checked_lines(spark, args.input)
    )
    return _show_errors(
        args, "Invalid lines", invalid_df.orderBy("file_name", "line_no")
    )


@_command(
    "--input", *options.LOG, "--resume", "--last-line", "--only-missing", "--any-order"
)
def publish_events(spark: SparkSession, args: Namespace) -> int:
    """Publish loan events from JSON Lines files, rejecting any file that contains an invalid line."""
    message_log = options.get_message_log(spark, args, keep_order=not args.any_order)
    if args.only_missing:
        if args.resume or args.last_line:
            raise ValueError(
                "--only-missing goes with neither --resume nor --last-line"
            )
        result = events.publish_missing(spark, args.input, message_log)
        print(
            events.format_publish_summary(
                message_log, event_lines.compute_payload_totals(result.sent).first()
            )
        )
        return _show_errors(
            args, "Skipped lines", result.skipped.orderBy("file_name", "line_no")
        )
    report_df = events.publish(
        spark, args.input, message_log, args.resume, args.last_line
    )
    if args.last_line:
        print(f"Stopped after line {args.last_line} of each file; go on with --resume")
        return _report_rejected_files(args, report_df)
    return _report_publish_result(args, message_log, report_df)


@_command("--input", "--log", "--checkpoint", "--output", "--max-messages")
def events_to_table(spark: SparkSession, args: Namespace) -> int:
    """Publish JSON Lines files to a file-based log and ingest them into the flattened table."""
    if not args.log:
        raise ValueError("Give --log")
    report_df = events.files_to_table(
        spark, args.input, args.log, args.checkpoint, args.output, args.max_messages
    )
    return _report_publish_result(args, StoredLog(spark, args.log), report_df)


def _report_publish_result(
    args: Namespace, message_log: MessageLog, report_df: DataFrame
) -> int:
    _show(
        args,
        "Published files",
        report_df.filter("status = 'published'").orderBy("file_name"),
    )
    exit_code = _report_rejected_files(args, report_df)
    print(
        events.format_publish_summary(
            message_log, event_lines.summarise_publication(report_df).first()
        )
    )
    return exit_code


def _report_rejected_files(args: Namespace, report_df: DataFrame) -> int:
    rejected_df = report_df.filter("status = 'refused'").select(
        "file_name", "first_invalid_line"
    )
    return _show_errors(args, "Refused files", rejected_df.orderBy("file_name"))


@_command(*options.STREAM, "--time-format")
def flatten_events(spark: SparkSession, args: Namespace) -> None:
    """Flatten loan events to one row per document and append them to a Parquet table."""
    ingest.flatten_events(
        _read_message_stream(spark, args),
        args.checkpoint,
        args.output,
        args.max_messages,
        args.time_format,
    )


@_command(
    *options.LOG,
    "--checkpoint",
    "--output",
    "--fields",
    "--max-messages",
    "--time-format",
)
def upgrade_events(spark: SparkSession, args: Namespace) -> None:
    """Add event fields to the flattened table, backfill existing rows from the log, and resume streaming."""
    message_log = options.get_existing_log(spark, args)
    table_path = args.output
    upgraded_df = events.upgrade(
        spark,
        message_log,
        args.checkpoint,
        table_path,
        args.fields,
        args.max_messages,
        args.time_format,
    )
    _show(
        args,
        "Rows by origin of the new fields",
        upgraded_df.groupBy(ingest.BACKFILLED).count(),
    )


def _register_rate_limited_stream(
    stream_fn: Callable[[DataFrame, str, str, int | None], None], **defaults: object
) -> None:
    def job(spark: SparkSession, args: Namespace) -> None:
        stream_fn(
            _read_message_stream(spark, args),
            args.checkpoint,
            args.output,
            args.max_messages,
        )

    _register(stream_fn, job, options.STREAM, defaults)


def _register_batch_per_fetch_stream(
    stream_fn: Callable[[DataFrame, str, str], None],
) -> None:
    """Register a streaming job that uses Spark's state store or file sink.

    Both process each fetch as one micro-batch, which for a file-based log consists of whole files.
    """

    def job(spark: SparkSession, args: Namespace) -> None:
        stream_fn(_read_message_stream(spark, args), args.checkpoint, args.output)

    _register(stream_fn, job, (*options.STREAM[:-1], "--fetch-messages"), {})


_register_rate_limited_stream(ingest.flatten_with_receipts)
_register_rate_limited_stream(ingest.route_dead_letters)
_register_rate_limited_stream(patterns.track_bursts, max_messages=None)
_register_rate_limited_stream(patterns.track_review_timeouts, max_messages=None)
_register_batch_per_fetch_stream(ingest.archive_messages)
_register_batch_per_fetch_stream(state.drop_replays)
_register_batch_per_fetch_stream(state.track_current_state)
_register_batch_per_fetch_stream(state.count_for_dashboard)
_register_batch_per_fetch_stream(state.count_hourly_decisions)


@_command(*options.STREAM, "--calls", max_messages=None)
def track_conversions(spark: SparkSession, args: Namespace) -> None:
    """Track the first application submitted within three days after each answered call."""
    calls_stream = datasets.stream_parquet(spark, args.calls, schemas.CALL)
    patterns.track_conversions(
        calls_stream,
        _read_message_stream(spark, args),
        args.checkpoint,
        args.output,
        args.max_messages,
    )


# Each micro-batch scans all customer summaries, so by default the backlog is processed in a single batch.
@_command(*options.STREAM, "--applications", max_messages=None)
def enrich_events(spark: SparkSession, args: Namespace) -> None:
    """Enrich each loan event with its customer's application history and append it to the output."""
    history_df = datasets.read_dataset(spark, args.applications)
    ingest.enrich_with_history(
        _read_message_stream(spark, args),
        history_df,
        args.checkpoint,
        args.output,
        args.max_messages,
    )


@_command(*options.LOG, "--events")
def audit_events(spark: SparkSession, args: Namespace) -> int:
    """Check that the flattened table contains each event in the log exactly once."""
    report_df = events.audit(
        spark, options.get_existing_log(spark, args), args.events
    ).orderBy(*schemas.LOG_PARTITION)
    _show(args, "Complete partitions", report_df.filter("replay_from IS NULL"))
    return _show_errors(
        args, "Incomplete partitions", report_df.filter("replay_from IS NOT NULL")
    )


@_command("--routed")
def recover_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Recover and flatten dead letters whose only error is a nonstandard amount or timestamp format."""
    _print_counts({events.RECOVERED: events.recover(spark, args.routed)})


@_command("--receipts")
def list_holes(spark: SparkSession, args: Namespace) -> int:
    """List the offset ranges a stream skipped because they were no longer available in the log."""
    gaps_df = events.find_offset_gaps(spark, args.receipts)
    return _show_errors(
        args, "Holes", gaps_df.orderBy(*schemas.LOG_PARTITION, "first_missing")
    )


@_command("--source", "--output", "--target-file-mib")
def compact_events(spark: SparkSession, args: Namespace) -> None:
    """Compact the flattened table's small files, partitioning the output by month."""
    _show(
        args,
        "Months",
        events.compact(spark, args.source, args.output, args.target_file_mib).orderBy(
            events.MONTH
        ),
    )


@_command("--source", "--output")
def nest_events(spark: SparkSession, args: Namespace) -> None:
    """Export the flattened table as nested JSON Lines, one event per message."""
    _print_counts(
        {
            events.NESTED: events.export_nested(
                datasets.read_dataset(spark, args.source), args.output
            )
        }
    )


@_command("--applications", "--events", "--output", "--single-file")
def export_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Export the cleaned applications and the flattened loan events as CSV."""
    _show(
        args,
        "Exports",
        dashboard.export(
            spark, args.applications, args.events, args.output, args.single_file
        ),
    )


@_command("--applications", "--events", "--output")
def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute and write the data for the six dashboard charts."""
    charts_df = dashboard.refresh(spark, args.applications, args.events, args.output)
    _show(args, "Rows by chart", charts_df.groupBy("chart").count().orderBy("chart"))


@_command("--kind", "--source", "--model")
def train_model(spark: SparkSession, args: Namespace) -> None:
    """Train a model on historical data and save it."""
    scoring.train(args.kind, datasets.read_dataset(spark, args.source), args.model)


@_command("--kind", "--source", "--model", "--output")
def apply_model(spark: SparkSession, args: Namespace) -> None:
    """Score applications, open reviews or planned calls with a saved model and write the results."""
    _print_counts(
        {
            scoring.SCORED: scoring.score(
                spark, args.kind, args.source, args.model, args.output
            )
        }
    )


@_command("--applications", "--calls", "--events", "--cutoff", "--output")
def purge_customers(spark: SparkSession, args: Namespace) -> None:
    """Copy the three tables, excluding customers last active before the cutoff, and write an audit report."""
    audit_df = retention.purge_inactive(
        spark, args.applications, args.calls, args.events, args.cutoff, args.output
    )
    _print_counts({retention.RECEIPT: audit_df})


@_command("name", "--data", "--save-to")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    result_df = QUERIES[args.name](spark, args.data)
    _show(
        args,
        args.name,
        (
            datasets.write_parquet(result_df, args.save_to, args.name)
            if args.save_to
            else result_df
        ),
    )


def list_queries(names: Sequence[str] = ()) -> None:
    """Print a summary of every named query, or the full description of the specified queries."""
    for name in names or QUERIES:
        description = inspect.getdoc(QUERIES[name]).replace("``", "")
        print(f"{name}: {description if names else description.splitlines()[0]}")
