"""Tests for repairing malformed values when the fix is unambiguous. Malformed input is synthetic."""

from lendmill.operators import events, repairs
from tests import samples
from tests.compare import assert_rows_equal, assert_results_equal
from tests.samples import HOUR, application, timestamp_at, event, iso_timestamp, message


def test_repairs_only_unambiguous_timestamps(spark):
    canonical = "2025-03-01 09:05:00"
    variants = (
        "01.03.2025 09:05:00",
        "2025-03-01T09:05:00",
        f"{canonical}.999",
        "2025-03-01 09:05",
        f" {canonical} ",
    )
    expected_repairs = dict.fromkeys(variants, canonical) | dict.fromkeys(
        ("2025-03-01", "01.03.2025"), "2025-03-01 00:00:00"
    )
    unchanged = (
        canonical,
        None,
        "",
        "unknown",
        "30.02.2025",
        "03/01/2025 09:05:00",
        "2025-03-01 25:00",
        f"{canonical}+03",
    )
    input_df = samples.applications(
        spark,
        *(application(ts, event_time=ts) for ts in (*expected_repairs, *unchanged)),
    )

    actual_df = repairs.repair_applications(input_df).select(
        "application_id", "event_time", "repaired_columns"
    )

    assert_rows_equal(
        actual_df,
        [(*pair, "event_time") for pair in expected_repairs.items()]
        + [(ts, ts, "") for ts in unchanged],
    )


def test_repair_normalizes_categories_and_is_idempotent(spark):
    dirty_row = application(
        "odd",
        channel="WEB ",
        decision_status="Approved",
        region_code="web",
        risk_level=None,
    )

    first_pass_df = repairs.repair_applications(
        samples.applications(spark, application(), application(), dirty_row)
    )

    columns = (
        "application_id",
        "channel",
        "decision_status",
        "region_code",
        "risk_level",
        "repaired_columns",
    )
    changed_df = first_pass_df.filter("repaired_columns != ''").select(*columns)
    assert_rows_equal(
        changed_df, [("odd", "web", "approved", "web", None, "decision_status,channel")]
    )
    second_pass_df = repairs.repair_applications(first_pass_df).filter(
        "repaired_columns = ''"
    )
    assert_results_equal(
        second_pass_df.drop("repaired_columns"), first_pass_df.drop("repaired_columns")
    )


def test_recovers_dead_letters_only_when_repair_is_unambiguous(spark):
    def make_payload(amount=7, time=iso_timestamp(0), application_id="loan_1"):
        return event(application_id, loan={"amount": amount}, submitted_at=time)

    recoverable = [
        make_payload("7"),
        make_payload(7.0),
        make_payload(7, "2025-03-01T00:00:00.9Z"),
        make_payload("7", "2025-03-01T00:00:00-01:00"),
    ]
    unrecoverable = [
        make_payload(7.5),
        make_payload("7,000"),
        make_payload(3e9),
        make_payload(None),
        make_payload(time="2025-03-01T00:00:00"),
    ]
    unrecoverable += [
        make_payload("7", application_id=None),
        make_payload("7")[:-1],
        None,
        " ",
    ]
    messages_df = samples.messages(
        spark,
        *(
            message(offset, value)
            for offset, value in enumerate(recoverable + unrecoverable)
        ),
    )

    recovered_df = repairs.recover_dead_letters(
        messages_df.withColumn("payload", events.payload_text()).drop("msg_value")
    )

    expected = [
        (offset, 7, ts, "passport")
        for offset, ts in enumerate(
            [timestamp_at(0), timestamp_at(0), timestamp_at(0), timestamp_at(HOUR)]
        )
    ]
    assert_rows_equal(
        recovered_df.select(
            "kafka_offset", "loan_amount", "submitted_at", "document_type"
        ),
        expected,
    )
