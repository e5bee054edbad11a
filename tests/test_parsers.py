"""Fuzz tests comparing the event and CSV parsers with pure-Python reference implementations on synthetic input."""

import csv
import json
import re
from datetime import UTC, datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from lendmill import schemas
from lendmill.operators import event_lines, events
from lendmill.sources import deliveries
from tests import samples
from tests.compare import assert_rows_equal

_EDGE_CASE_JSON_VALUES = (
    *(
        None,
        True,
        0,
        -1,
        2**31 - 1,
        2**31,
        10**30,
        1.0,
        -2.5,
        "",
        "7",
        "null",
        "é💶\n",
        [],
        [None],
        {},
    ),
    *(
        [{"type": "passport", "amount": 3}],
        {"amount": 3, "score": {"score": [4]}, "region": ["x"]},
    ),
    *(
        "2025-03-01T23:59:59-0130",
        "2025-02-29T00:00:00Z",
        "2025-03-01T00:00:00+03:00",
        "1582-10-10T00:00:00+14",
    ),
)
_EDGE_CASE_CSV_FIELDS = (
    *(
        "",
        '""',
        " ",
        " a ",
        "#a",
        "NULL",
        "null",
        "\\N",
        "é💶",
        "\u00a0",
        "\u2028",
        '"a,b"',
        '"a ""b"""',
        '","',
        "a\tb",
    ),
    *(
        "7",
        "+7",
        "-0",
        "007",
        '"7"',
        "7 ",
        "1.5",
        "2147483647",
        "2147483648",
        "٧",
        "true",
        "FaLsE",
        "yes",
        "true ",
    ),
)


def make_corrupted_events(count):
    rng = Random(1)

    def corrupt(value):
        if rng.random() < 0.12:
            return rng.choice(_EDGE_CASE_JSON_VALUES)
        if isinstance(value, dict):
            fields = rng.sample(list(value.items()), len(value))
            return {
                rng.choice((*[name] * 20, name.title(), "extra")): corrupt(child)
                for name, child in fields
            }
        if isinstance(value, list):
            documents = (corrupt(value[0]) for _ in range(rng.randrange(4)))
            return [
                document for document in documents if isinstance(document, dict | None)
            ]
        return value

    corrupted = (corrupt(json.loads(samples.event())) for _ in range(count))
    payloads = [
        json.dumps(value, ensure_ascii=rng.random() < 0.5)
        for value in corrupted
        if not isinstance(value, list)
    ]
    return [
        payload[: rng.randint(1, len(payload))] if rng.random() < 0.05 else payload
        for payload in payloads
    ]


def reference_parse_event(payload):
    """Return the expected flattened rows for one event payload."""

    def get_field(value, *path):
        for name in path:
            value = value.get(name) if isinstance(value, dict) else None
        return value

    def to_string(value):
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )

    def to_int(value):
        return value if type(value) is int and -(2**31) <= value < 2**31 else None

    def to_timestamp(value):
        if isinstance(value, str) and re.fullmatch(
            r".{10}T.{8}(Z|[+-](\d\d){1,2})", value
        ):
            return call_or_default(
                lambda: datetime.fromisoformat(value)
                .astimezone(UTC)
                .replace(tzinfo=None)
            )
        return None

    event = call_or_default(lambda: json.loads(payload))
    documents = get_field(event, "documents")
    documents = documents if isinstance(documents, list) else None
    return [
        (
            *(
                to_string(get_field(event, *path.split()))
                for path in ("application_id", "customer customer_id")
            ),
            to_string(get_field(event, "customer", "region")),
            *(
                to_int(get_field(event, *path.split()))
                for path in ("loan amount", "loan term_months", "scoring score")
            ),
            to_string(get_field(event, "scoring", "risk_level")),
            *(to_string(get_field(document, name)) for name in ("type", "status")),
            -1 if documents is None else len(documents),
            to_string(get_field(event, "decision_status")),
            to_timestamp(get_field(event, "submitted_at")),
        )
        for document in documents or [None]
    ]


def reference_parse_call(line):
    fields = [field or None for field in next(csv.reader([line]))] + [None] * 9
    duration = fields[7] or ""
    flag = (fields[8] or "").lower()
    is_int32 = (
        re.fullmatch("[+-]?[0-9]+", duration) and -(2**31) <= int(duration) < 2**31
    )
    return (
        *fields[:7],
        int(duration) if is_int32 else None,
        {"true": True, "false": False}.get(flag),
    )


def call_or_default(func, otherwise=None):
    try:
        return func()
    except ValueError:
        return otherwise


def test_corrupted_field_does_not_affect_other_fields(spark):
    payloads = make_corrupted_events(3000)
    flat_df = events.flatten_messages(
        samples.messages(
            spark,
            *(
                samples.message(offset, payload)
                for offset, payload in enumerate(payloads)
            )
        )
    )
    expected = [
        (offset, *row)
        for offset, payload in enumerate(payloads)
        for row in reference_parse_event(payload)
    ]
    assert_rows_equal(
        flat_df.select("kafka_offset", *events.FLAT_EVENT_COLUMNS), expected
    )


def test_line_validation_reports_first_matching_rejection_reason(spark):
    def get_rejection_reason(line):
        value = call_or_default(lambda: json.loads(line), otherwise=ValueError)
        if not isinstance(value, dict):
            return "not_json" if value is ValueError else "not_object"
        return (
            None
            if isinstance(value.get("application_id"), str | None)
            else "id_not_text"
        )

    lines = make_corrupted_events(3000)
    validated_df = event_lines.check(
        spark.createDataFrame([(line,) for line in lines], "line_text string")
    )
    assert_rows_equal(
        validated_df.select("line_text", "reason"),
        [(line, get_rejection_reason(line)) for line in lines],
    )


@pytest.mark.parametrize("source", ["calls.csv", "archive.parquet"])
def test_records_from_files_and_archives_match_stdlib_csv_reader(
    spark, tmp_path, source
):
    rng = Random(2)
    lines = [
        "header",
        *(
            ",".join(rng.choices(_EDGE_CASE_CSV_FIELDS, k=rng.choice((1, 5, 9, 9, 12))))
            for _ in range(3000)
        ),
    ]
    samples.write_lines(tmp_path / "calls.csv", *lines)
    archive_rows = (
        {"file_name": "calls.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    )
    pq.write_table(
        samples.table(archive_rows, schemas.LINE), tmp_path / "archive.parquet"
    )
    records_df = deliveries.read_csv_records(
        spark, str(tmp_path / source), schemas.CALL
    )
    assert_rows_equal(
        records_df,
        [
            ("calls.csv", *reference_parse_call(line))
            for line in lines[1:]
            if line.strip(" ")
        ],
    )
