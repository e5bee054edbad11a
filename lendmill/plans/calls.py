"""Queries that load, upsert, snapshot and validate the calls table."""

from pyspark.sql import DataFrame, SparkSession

from lendmill import schemas
from lendmill.jobs import calls as jobs
from lendmill.operators import calls
from lendmill.operators.audits import diff_by_key
from lendmill.plans import tables
from lendmill.plans.sql_views import CALL_COLUMNS_SQL, CALL_RECORDS_SQL
from lendmill.scratch import materialize, create_scratch_folder
from lendmill.sources.keyed_table import KeyedTable


def calls_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files that pass primary key validation into a new table, and return the table.

    A file with a null or duplicate ``call_id`` is rejected entirely. If an ID appears in several loaded files, the
    record from the file whose name sorts last is kept.
    """
    return jobs.load(
        spark,
        tables.unpack_archive(spark, data_dir, "call_lines"),
        create_scratch_folder(spark, "calls"),
    ).table


CALLS_LOAD_JOB_SQL = f"""
    WITH records AS {CALL_RECORDS_SQL}
    SELECT {CALL_COLUMNS_SQL}
    FROM records
    WHERE file_name IN (SELECT file_name FROM records GROUP BY file_name HAVING count(DISTINCT call_id) = count(*))
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY file_name DESC) = 1"""


def calls_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files into a catalog table and return the results of five post-load checks.

    Files are rejected as in ``calls_load_job``. The checks are ``row_count``, ``preview``, ``time_range``,
    ``by_region`` and ``by_status``; ``item`` holds the key, region or status that a row refers to.
    """
    with tables.scratch_table(spark, "calls") as table:
        load_result = jobs.load(
            spark, tables.get_table_path(spark, data_dir, "call_lines"), table
        )
        return materialize(
            calls.build_check_report(load_result.profile, load_result.table), "checks"
        )


CALLS_CATALOG_JOB_SQL = f"""
    WITH loaded AS MATERIALIZED ({CALLS_LOAD_JOB_SQL})
    SELECT check_name,
        row_number() OVER (PARTITION BY check_name ORDER BY calls_count DESC, item NULLS FIRST) AS row_no,
        item, calls_count, min_call_time, max_call_time, avg_duration_sec
    FROM (
        SELECT 'row_count' AS check_name, count(*) AS calls_count FROM loaded
        UNION ALL BY NAME (SELECT 'preview' AS check_name, call_id AS item FROM loaded ORDER BY call_id LIMIT 10)
        UNION ALL BY NAME
        SELECT 'time_range' AS check_name, min(call_time) AS min_call_time, max(call_time) AS max_call_time FROM loaded
        UNION ALL BY NAME
        SELECT 'by_region' AS check_name, region_code AS item, count(*) AS calls_count FROM loaded GROUP BY region_code
        UNION ALL BY NAME
        SELECT 'by_status' AS check_name, call_status AS item, count(*) AS calls_count,
            avg(duration_sec) AS avg_duration_sec
        FROM loaded GROUP BY call_status)"""


def _copy_calls_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    table = KeyedTable(
        spark, create_scratch_folder(spark, "calls"), [calls.PRIMARY_KEY]
    )
    table.replace(tables.calls(spark, data_dir))
    return table


def calls_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming calls into a copy of the table, and return it with each row's change type.

    The last input record for an ID replaces the entire row, and records with a null ID are quarantined.
    ``change_type`` is ``inserted``, ``updated`` or ``unchanged``.
    """
    return jobs.upsert(
        spark,
        tables.get_table_path(spark, data_dir, "call_lines"),
        _copy_calls_table(spark, data_dir).path,
    ).table


CALLS_UPSERT_JOB_SQL = f"""
    WITH delivered AS (
        SELECT {CALL_COLUMNS_SQL} FROM {CALL_RECORDS_SQL}
        WHERE call_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY file_name DESC, line_no DESC) = 1)
    SELECT delivered.*, CASE WHEN calls.call_id IS NULL THEN 'inserted'
        WHEN {" OR ".join(f"delivered.{name} IS DISTINCT FROM calls.{name}" for name in schemas.CALL.names)}
        THEN 'updated' ELSE 'unchanged' END AS change_type
    FROM delivered LEFT JOIN calls ON delivered.call_id = calls.call_id
    UNION ALL
    SELECT *, 'unchanged' FROM calls ANTI JOIN delivered USING (call_id)"""


def calls_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the calls table before and after upserting the input files.

    One row per changed call. ``changed_columns`` is populated for updates. Downstream consumers can apply these
    changes instead of reloading the full table.
    """
    table = _copy_calls_table(spark, data_dir)
    before_df = table.read()
    jobs.upsert(spark, tables.get_table_path(spark, data_dir, "call_lines"), table.path)
    return diff_by_key(before_df, table.read(), [calls.PRIMARY_KEY])


CALLS_TABLE_DIFF_SQL = f"""
    SELECT call_id, change_type, if(change_type = 'updated', concat_ws(',',
        {", ".join(f"if(merged.{name} IS DISTINCT FROM calls.{name}, '{name}', NULL)" for name in schemas.CALL.names)}
    ), NULL) AS changed_columns
    FROM ({CALLS_UPSERT_JOB_SQL}) AS merged LEFT JOIN calls USING (call_id)
    WHERE change_type != 'unchanged'"""


def calls_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV snapshot of the table and read it back.

    Nulls, empty strings and the literal string NULL remain distinct. Quotes, line breaks and surrounding spaces
    are preserved.
    """
    return jobs.snapshot(
        spark,
        tables.get_table_path(spark, data_dir, "calls"),
        create_scratch_folder(spark, "snapshot"),
    )


CALLS_SNAPSHOT_JOB_SQL = "SELECT * FROM calls"


def calls_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and existing keys in each input file, and report whether it can be loaded.

    One row per file, including files with no records. A duplicate key is *conflicting* if its records differ. Only
    null and duplicate keys block a load.
    """
    input_path = tables.get_table_path(spark, data_dir, "call_lines")
    return jobs.check_input_keys(
        spark, input_path, tables.get_table_path(spark, data_dir, "calls")
    )


CALLS_KEY_VIOLATIONS_SQL = f"""
    WITH versions AS (SELECT file_name, {CALL_COLUMNS_SQL}, count(*) AS copies FROM {CALL_RECORDS_SQL} GROUP BY ALL),
        keys AS (SELECT file_name, call_id, sum(copies) AS copies, count(*) AS versions FROM versions GROUP BY ALL)
    SELECT file_name,
        coalesce(sum(copies), 0)::BIGINT AS records_count,
        coalesce(sum(copies) FILTER (call_id IS NULL), 0)::BIGINT AS null_keys,
        count(call_id) FILTER (copies > 1) AS repeated_keys,
        count(call_id) FILTER (versions > 1) AS conflicting_keys,
        count(call_id) FILTER (call_id IN (SELECT call_id FROM calls)) AS existing_keys,
        null_keys = 0 AND repeated_keys = 0 AS loadable
    FROM (SELECT DISTINCT file_name FROM call_lines) LEFT JOIN keys USING (file_name)
    GROUP BY file_name"""


def calls_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the calls table."""
    return calls.row_count(tables.calls(spark, data_dir))


CALLS_ROW_COUNT_SQL = "SELECT count(*) AS rows_count FROM calls"


def calls_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum call time, compared as strings.

    Values are not parsed, so a malformed timestamp can appear as the minimum or maximum.
    """
    return calls.time_range(tables.calls(spark, data_dir))


CALLS_TIME_RANGE_SQL = (
    "SELECT min(call_time) AS min_call_time, max(call_time) AS max_call_time FROM calls"
)


def calls_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per region, sorted by count descending."""
    return calls.by_region(tables.calls(spark, data_dir))


CALLS_BY_REGION_SQL = "SELECT region_code, count(*) AS calls_count FROM calls GROUP BY ALL ORDER BY calls_count DESC"


def calls_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call count and average duration per status, sorted by count descending.

    The average ignores null durations and is not rounded.
    """
    return calls.by_status(tables.calls(spark, data_dir))


CALLS_BY_STATUS_SQL = """
    SELECT call_status, count(*) AS calls_count, avg(duration_sec) AS avg_duration_sec
    FROM calls GROUP BY ALL ORDER BY calls_count DESC"""


def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per campaign, sorted by count descending and then by campaign name."""
    return calls.count_calls_by(tables.calls(spark, data_dir), "campaign_type")


SORT_BY_COUNT_DESC_SQL = """
    SELECT campaign_type, count(*) AS calls_count FROM calls
    GROUP BY ALL ORDER BY calls_count DESC, campaign_type NULLS FIRST"""


def calls_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten calls in primary key order."""
    return calls.preview(tables.calls(spark, data_dir))


CALLS_PREVIEW_SQL = "SELECT * FROM calls ORDER BY call_id LIMIT 10"
