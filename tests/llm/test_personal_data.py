"""Test anchor-based PII detection against a regex search. All addresses, numbers and secrets are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmill.llm import queries
from lendmill.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_spans,
)
from lendmill.llm.tables import read_table
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a0159 .-+@()_é💶\n",
    "255",
    "256",
    "007",
    "1.2",
    ".3.4",
    "x@y",
    ".org",
    CARD_NUMBER,
    "+1 (555) ",
    "555-0100",
]


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def passes_luhn(value):
    weighted_digits = "".join(
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(map(int, weighted_digits)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_anchor_detection_matches_regex_reference(text):
    spans = find_spans(text)
    expected = reference_pii_spans(text)
    assert spans[: len(expected)] == expected
    for kind, start, end in spans[len(expected) :]:
        assert kind in ("card_in_run", "phone_in_run")
        pattern, is_valid = PATTERNS[kind.removesuffix("_in_run")]
        invalid_matches = [
            match for match in re.finditer(pattern, text) if not is_valid(match[0])
        ]
        assert re.fullmatch(pattern, text[start:end]) and is_valid(text[start:end])
        assert any(
            match.start() <= start and end <= match.end() for match in invalid_matches
        )


@pytest.mark.parametrize(
    ("text", "values"),
    [
        (f"card {CARD_NUMBER} 12/31", {"card_in_run": CARD_NUMBER}),
        ("order 7 4111-1111-1111-1111 2031", {"card_in_run": "4111-1111-1111-1111"}),
        (
            "10.0.0.1 4111111111111111",
            {"ip": "10.0.0.1", "card_in_run": "4111111111111111"},
        ),
        (
            "+1 (555) 555-0100. 10.20.30.40",
            {"ip": "10.20.30.40", "phone_in_run": "+1 (555) 555-0100"},
        ),
        # Prefer the longer match when a phone number's end is ambiguous: over-masking cannot leak PII.
        (
            f"+1 (555) 555-0100 {CARD_NUMBER}",
            {"card_in_run": CARD_NUMBER, "phone_in_run": "+1 (555) 555-0100 4111"},
        ),
        (f"readings 5000 {CARD_NUMBER} 5002", {}),
        ("4111 1111 1111 1112 12/31 and +12345678901234567890 5", {}),
    ],
)
def test_extracts_pii_adjacent_to_other_numbers(text, values):
    assert [(kind, text[start:end]) for kind, start, end in find_spans(text)] == list(
        values.items()
    )


def test_pii_adjacent_to_other_numbers_uses_standard_mask(spark):
    masked_df = mask_personal_data(
        make_documents_df(
            spark, [(1, f"+1 555 555 0100 10.20.30.40 paid by {CARD_NUMBER} 12/31")]
        )
    )
    assert_rows_equal(masked_df, [(1, "<PHONE> <IP> paid by <CARD> 12/31")])


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("see ftp://jo:pw@localhost/x", "login", "jo:pw"),
        ("Ship to 12 Old Mill Road, please", "address", "12 Old Mill Road"),
        (
            "IBAN: DE89 3704 0044 0532 0130 00.",
            "account",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("my account no. 12345678", "account", "12345678"),
        ("my account number is 12345678.", "account", "12345678"),
        ("Account:\r\n12345678", "account", "12345678"),
        ('ACCESS_TOKEN = "abc123def456"', "secret", "abc123def456"),
    ],
)
def test_span_covers_only_value_after_context_keyword(text, kind, value):
    assert [
        (detected_kind, text[start:end])
        for detected_kind, start, end in find_spans(text)
    ] == [(kind, value)]


@st.composite
def ibans(draw):
    """Generate an IBAN of any allowed length with valid check digits, either compact or in groups of four."""
    bban = draw(st.text("0123456789AZ", min_size=11, max_size=30))
    check_digits = 98 - int(f"{bban}ZZ00".replace("A", "10").replace("Z", "35")) % 97
    return draw(st.sampled_from(["", " "])).join(
        re.findall(".{1,4}", f"ZZ{check_digits:02}{bban}")
    )


@settings(max_examples=500)
@given(
    st.sampled_from(["", "pay to ", "IBAN ", "IBAN:\n", "my account is "]),
    ibans(),
    st.sampled_from(
        ["", ".", " today", " EUR", " 2031", " BIC TESTZZ22", " TESTZZ22", " 12 34"]
    ),
)
def test_span_covers_iban_regardless_of_surrounding_text(prefix, iban, suffix):
    account_spans = [
        (start, end)
        for kind, start, end in find_spans(prefix + iban + suffix)
        if kind.startswith("account")
    ]
    assert (
        account_spans
        and account_spans[0][0] == len(prefix)
        and account_spans[0][1] >= len(prefix + iban)
    )


def test_iban_span_excludes_following_word():
    assert find_spans("IBAN BE68 5390 0754 7034 BIC TESTZZ22") == [
        ("account_in_run", 5, 24)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "order 12345678",
        "BE69 5390 0754 7034 BIC",
        "partBE68539007547034",
        "flight ZZ1234",
    ],
)
def test_account_without_context_keyword_requires_standalone_valid_iban(text):
    assert find_spans(text) == []


def test_text_without_pii_has_no_false_positives():
    text = "IBAN DE88 3704 0044 0532 0130 00; take into account 12 cases; the secret: patience, version 1.2.3, a@b"
    assert find_spans(text + " https://host.test:80/a address 5 problems") == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "a@",
        "1.",
        "+1",
        "1 ",
        "@a.",
        "://",
        "token=",
        "4111 ",
        "ZZ11",
        "ZZ11 ",
        "0" * 5000 + ".",
    ],
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * (100_000 // len(unit)) + "@")
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_prefix = "💶" * 300_000
    rows = [
        (1, None),
        (2, ""),
        (None, f"{long_prefix} jo@mail.test"),
        (3, "10.0.0.1@mail.test!"),
        (3, "10.0.0.1@mail.test!"),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected_masked = [
        (1, None),
        (2, ""),
        (None, f"{long_prefix} <EMAIL>"),
        (3, "<EMAIL>!"),
        (3, "<EMAIL>!"),
    ]
    assert_rows_equal(
        check_and_drop_conflicting_columns(mask_personal_data(documents_df)),
        expected_masked,
    )

    pii_table = check_and_drop_conflicting_columns(
        find_personal_data(with_conflicting_columns(documents_df, "spans"))
    )
    spans_by_doc = {
        doc_id: [tuple(span.values()) for span in doc_spans]
        for doc_id, _, doc_spans in to_sorted_rows(pii_table)
    }
    assert spans_by_doc == {
        1: [],
        2: [],
        None: [("email", 300_001, 300_013)],
        3: [("email", 0, 18), ("ip", 0, 8)],
    }
    assert_rows_equal(find_personal_data(make_documents_df(spark, [])), [])


def test_report_matches_regex_reference_on_sample_data(spark, medium_dir):
    expected = []
    for doc_id, text in to_sorted_rows(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    ):
        spans = reference_pii_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *([span[0] for span in spans].count(kind) for kind in PATTERNS),
                digest,
            )
        )
    assert_rows_equal(queries.personal_data(spark, medium_dir).drop("spans"), expected)
