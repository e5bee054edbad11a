"""Shared CLI option definitions and helpers that resolve them to data sources."""

from argparse import ArgumentTypeError, Namespace
from datetime import date
from difflib import get_close_matches

from pyspark.sql import SparkSession

from lendmill import storage
from lendmill.jobs import scoring
from lendmill.operators import calls, marts
from lendmill.operators.events import AddedField
from lendmill.plans.catalog import QUERIES
from lendmill.sources.database import DatabaseTable
from lendmill.sources.kafka import KafkaLog
from lendmill.sources.login import Login
from lendmill.sources.message_log import (
    DEFAULT_BATCH_MESSAGES,
    DEFAULT_TOPIC,
    MessageLog,
    StoredLog,
)

# The environment variables <prefix>_USERNAME and <prefix>_PASSWORD hold the credentials.
KAFKA_LOGIN = "LENDMILL_KAFKA"
DATABASE_LOGIN = "LENDMILL_DATABASE"

_DATASET_HELP = "a Parquet folder, a keyed table or table:NAME"
_MART_NAMES = [mart.name for mart in marts.MARTS]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _parse_added_field(text: str) -> AddedField:
    name, field_spec = _parse_setting(text)
    path, _, data_type = field_spec.partition(":")
    return AddedField(name, path, data_type or "string")


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"expected a positive whole number, not {text}")
    return int(text)


def _validate_query_name(text: str) -> str:
    if text not in QUERIES:
        suggestions = ", ".join(get_close_matches(text, QUERIES, cutoff=0))
        raise ArgumentTypeError(
            f"there is no query {text}; the closest names are {suggestions}"
        )
    return text


def _path_option(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


DEFINITIONS = {
    "--input": _path_option(
        "delivered files: a file, a folder, a glob pattern or a Parquet archive of lines"
    ),
    "--landing": _path_option("the folder in which delivered files land"),
    "--source": _path_option(f"the rows to read: {_DATASET_HELP}"),
    "--applications": _path_option(f"the applications: {_DATASET_HELP}"),
    "--events": _path_option(f"the flat loan events: {_DATASET_HELP}"),
    "--calls": _path_option(
        "the calls: for a stream, the folder in which their Parquet files land"
    ),
    "--table": _path_option("the keyed table: a folder or table:NAME"),
    "--model": _path_option("the folder of the saved model"),
    "--output": _path_option("the folder to write to"),
    "--checkpoint": _path_option(
        "the folder in which the stream remembers its progress; keep it with the output"
    ),
    "--snapshot": _path_option("the output folder of snapshot-calls"),
    "--routed": _path_option("the output folder of route-dead-letters"),
    "--receipts": _path_option("the output folder of flatten-with-receipts"),
    "--before": _path_option(f"the earlier table: {_DATASET_HELP}"),
    "--after": _path_option(f"the later table: {_DATASET_HELP}"),
    "--key": {
        "required": True,
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "the columns that identify a row",
    },
    "--marts": {
        "nargs": "+",
        "choices": _MART_NAMES,
        "default": _MART_NAMES,
        "help": "the marts to keep (default: all)",
    },
    "--data": _path_option(
        "the folder with the six Parquet tables, or a .json file of their locations by name"
    ),
    "--save-to": {
        "metavar": "PATH",
        "help": "store the whole result below this folder",
    },
    "--log": {
        "metavar": "PATH",
        "help": "a message log kept as Parquet files, instead of a broker",
    },
    "--bootstrap-servers": {
        "metavar": "HOST:PORT",
        "help": f"the broker; log in with {KAFKA_LOGIN}_USERNAME and {KAFKA_LOGIN}_PASSWORD",
    },
    "--topic": {
        "help": f"the topic (default: {DEFAULT_TOPIC}; all topics when reading a stored log)"
    },
    "--ca-file": {
        "metavar": "PATH",
        "help": "the PEM file of the authority behind the broker's certificate",
    },
    "--starting-offsets": {
        "default": "earliest",
        "help": 'where a first run starts: earliest (default), latest or JSON such as {"topic": {"0": 42}}',
    },
    "--max-messages": {
        "type": _parse_positive_int,
        "default": DEFAULT_BATCH_MESSAGES,
        "help": "the most messages in one batch (default: %(default)s)",
    },
    "--fetch-messages": {
        "type": _parse_positive_int,
        "default": DEFAULT_BATCH_MESSAGES,
        "dest": "max_messages",
        "help": "the most messages in a batch from a broker; from a stored log, whole files of that many KiB in all",
    },
    "--time-format": {
        "metavar": "PATTERN",
        "help": "the Spark datetime pattern of submitted_at, if not the usual one",
    },
    "--csv-option": {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "dest": "csv_options",
        "metavar": "NAME=VALUE",
        "help": "an option of Spark's CSV reader; may be repeated",
    },
    "--fields": {
        "required": True,
        "type": _parse_added_field,
        "nargs": "+",
        "metavar": "COLUMN=PATH:TYPE",
        "help": "the new columns, such as loan_currency=loan.currency:string",
    },
    "--cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "the first UTC day to keep",
    },
    "--last-line": {
        "type": _parse_positive_int,
        "metavar": "NO",
        "help": "stop after this line of each file, until --resume",
    },
    "--kind": {
        "required": True,
        "choices": list(scoring.MODEL_SPECS),
        "help": "what the model predicts",
    },
    "--max-files": {
        "type": _parse_positive_int,
        "help": "the most files in one batch (default: all)",
    },
    "--jdbc-url": {
        "metavar": "URL",
        "help": f"read the table from this database; log in with {DATABASE_LOGIN}_USERNAME and _PASSWORD",
    },
    "--split-at": {
        "nargs": "+",
        "default": (),
        "metavar": "KEY",
        "help": "ascending keys that split that read (default: even ranges from the least to the greatest key)",
    },
    "--target-file-mib": {
        "type": float,
        "default": 128,
        "help": "the wanted file size (default: %(default)s)",
    },
    "--by-month": _flag_option("lay the cleaned table out in one folder per month"),
    "--single-file": _flag_option("write one file per export, through a single task"),
    "--resume": _flag_option(
        "go on with a publication to a stored log that was stopped, sending nothing twice"
    ),
    "--only-missing": _flag_option(
        "send only the valid lines whose bytes the log lacks, and refuse no file"
    ),
    "--any-order": _flag_option(
        "send a key's lines to the broker from many tasks at once, giving up their order"
    ),
    "name": {
        "type": _validate_query_name,
        "metavar": "NAME",
        "help": "a name that list-queries prints",
    },
    "--show": {
        "type": _parse_positive_int,
        "default": 40,
        "metavar": "ROWS",
        "help": "the most rows to print of a report",
    },
    "--set": {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "dest": "settings",
        "metavar": "NAME=VALUE",
        "help": "a Spark setting; may be repeated",
    },
}

COMMON = ("--show", "--set")
LOG = ("--log", "--bootstrap-servers", "--topic", "--ca-file")
STREAM = (*LOG, "--checkpoint", "--output", "--starting-offsets", "--max-messages")


def get_message_log(
    spark: SparkSession, args: Namespace, keep_order: bool = True
) -> MessageLog:
    """Return the Kafka topic or file-based log specified by the ``LOG`` options."""
    if bool(args.log) == bool(args.bootstrap_servers):
        raise ValueError("Give either --log or --bootstrap-servers")
    if args.log:
        return StoredLog(spark, args.log, args.topic)
    credentials = Login.from_environment(KAFKA_LOGIN)
    return KafkaLog(
        spark,
        args.bootstrap_servers,
        args.topic or DEFAULT_TOPIC,
        credentials,
        args.ca_file,
        keep_order,
    )


def get_existing_log(spark: SparkSession, args: Namespace) -> MessageLog:
    """Like ``get_message_log``, but raise on a missing path so read-only jobs don't treat a typo as an empty log."""
    if args.log and not storage.exists(spark, args.log):
        raise FileNotFoundError(f"There is no message log at {args.log}")
    return get_message_log(spark, args)


def get_selected_marts(args: Namespace) -> list[marts.Mart]:
    """Return the marts selected with ``--marts``."""
    return [mart for mart in marts.MARTS if mart.name in args.marts]


def get_calls_table(args: Namespace) -> str | DatabaseTable:
    """Return the calls table's location, or a ``DatabaseTable`` if ``--jdbc-url`` is set."""
    if not args.jdbc_url:
        return args.table
    return DatabaseTable(
        args.jdbc_url,
        args.table,
        calls.PRIMARY_KEY,
        Login.from_environment(DATABASE_LOGIN),
        args.split_at,
    )
