"""Explicit schemas and known category values for the lending data. Readers never infer a schema from text."""

from pyspark.sql.types import ArrayType, DataType, StructType


def _build_struct(**fields: str | DataType) -> StructType:
    schema = StructType()
    for name, data_type in fields.items():
        schema.add(name, data_type)
    return schema


APPLICATION = _build_struct(
    application_id="string",
    event_time="string",
    customer_id="string",
    region_code="string",
    product_type="string",
    requested_amount="double",
    term_months="integer",
    credit_score="integer",
    risk_level="string",
    decision_status="string",
    approved_amount="double",
    channel="string",
    employee_review_flag="boolean",
    processing_time_sec="double",
)
APPLICATION_CATEGORIES = (
    "region_code",
    "product_type",
    "risk_level",
    "decision_status",
    "channel",
)

CALL = _build_struct(
    call_id="string",
    call_time="string",
    client_id="string",
    region_code="string",
    campaign_type="string",
    call_status="string",
    client_response="string",
    duration_sec="integer",
    follow_up_required="boolean",
)

# JSON payload published whenever an application's documents or decision change.
LOAN_EVENT = _build_struct(
    application_id="string",
    customer=_build_struct(customer_id="string", region="string"),
    loan=_build_struct(amount="integer", term_months="integer"),
    scoring=_build_struct(score="integer", risk_level="string"),
    documents=ArrayType(_build_struct(type="string", status="string")),
    decision_status="string",
    submitted_at="string",
)

# A message consumed from a broker or a stored log.
MESSAGE = _build_struct(
    msg_offset="long",
    msg_partition="integer",
    topic="string",
    msg_timestamp="timestamp",
    timestamp_type="integer",
    msg_key="binary",
    msg_value="binary",
)

# One line of an input text file.
LINE = _build_struct(file_name="string", line_no="long", line_text="string")

LOG_PARTITION = ("topic", "msg_partition")
LOG_POSITION = (*LOG_PARTITION, "msg_offset")
LOG_ORDER = ("msg_timestamp", *LOG_POSITION)

# Category values with a business meaning. Other values are allowed and passed through unchanged.
DECISIONS = ("approved", "rejected", "manual_review")
FINAL_DECISIONS = ("approved", "rejected")
PRODUCTS = ("cash_loan", "credit_card", "mortgage", "car_loan", "bnpl")
DOCUMENT_TYPES = (
    "passport",
    "income_statement",
    "bank_statement",
    "employment_contract",
)
