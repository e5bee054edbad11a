"""Generate an edge-case dataset for query tests. All data is synthetic, and much of it is deliberately malformed.

IDs come from small pools and timestamps from a coarse grid, so ties, duplicates and gaps that fall exactly on a
threshold are common. The data is skewed: one customer, one application and one file each hold about a third of their table.
"""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from lendmill import schemas
from tests import samples
from tests.samples import DAY, HOUR

_EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "NULL",
    "Süd",
    "a,b",
    'say "hi"',
    "back\\slash",
    "#1",
    "\U0001f4b6",
    "～",
    "x" * 300,
)
_STATUSES = (
    *schemas.DECISIONS,
    *schemas.DECISIONS,
    "manual_review",
    "Approved",
    "approved ",
    None,
)
_INVALID_CSV_TIMESTAMPS = (
    None,
    "",
    "2025-02-30 00:00:00",
    "2025-03-01",
    "2025-03-01T00:00:00",
    "2025-03-01 24:00:00",
)
_EDGE_CASE_CSV_TIMESTAMPS = (
    "1969-12-31 23:59:59",
    "2024-02-29 12:00:00",
    "2099-12-31 23:59:59",
    "2025-10-05 02:15:00",
)
_EDGE_CASE_ISO_TIMESTAMPS = (
    None,
    5,
    "",
    "2025-03-01T03:00:00+03",
    "2025-03-01T05:30:00+0530",
    "2025-03-01T00:00:00+03:00",
)
_INVALID_EVENT_PAYLOADS = (
    None,
    "",
    " \t\r\n",
    "null",
    "5",
    '"text"',
    "[]",
    "{}",
    '{"application_id":"loan_1","loan":{',
    "junk",
)
_INVALID_LINES = (
    "  ",
    "{} junk",
    "{}{}",
    "{'a':1}",
    '{"a":1,}',
    '{"a":NaN}',
    "[1]",
    "null",
    '{"application_id":7}',
)
_FILE_NAMES = ("a.csv", "a.csv", "B.csv", "c d+e.csv", "é=1%.csv", "z:9.csv")


def write_tables(output_dir: Path, rows: int = 400, seed: int = 7) -> str:
    """Write the six tables with about ``rows`` rows each, and return the output directory."""
    generator = _RandomDataGenerator(seed)
    tables = {
        "applications": (
            generator.with_repeats([generator.application() for _ in range(rows)]),
            schemas.APPLICATION,
        ),
        "calls": ([generator.call(f"call_{i}") for i in range(rows)], schemas.CALL),
        "loan_messages": (generator.messages(rows), schemas.MESSAGE),
        "application_lines": (generator.application_lines(rows // 2), schemas.LINE),
        "call_lines": (generator.call_lines(rows // 2), schemas.LINE),
        "loan_event_lines": (generator.event_lines(rows // 2), schemas.LINE),
    }
    for name, (records, schema) in tables.items():
        generator.shuffle(records)
        pq.write_table(
            samples.table(records, schema),
            output_dir / f"{name}.parquet",
            row_group_size=150,
        )
    return str(output_dir)


class _RandomDataGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.logged: list[str | None] = []

    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def number(self, cardinality: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(1, cardinality)

    def category(self, *common_values: str) -> object:
        return self.mostly(self.choice(common_values), *_EDGE_CASE_STRINGS)

    def second(self) -> int:
        day = self.choice((0, 0, 0, 1, 1, 2, 3, 4, 7, 30, 31, 61, 62, 110))
        return (
            day * DAY
            + self.choice((0, 0, 0, HOUR // 2, HOUR, DAY - 1))
            + self.choice((0, 0, 0, 1, 64))
        )

    def plain_time(self) -> object:
        return self.mostly(
            samples.csv_timestamp(self.second()),
            *_INVALID_CSV_TIMESTAMPS,
            *_EDGE_CASE_CSV_TIMESTAMPS,
        )

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 10)

    def application(self) -> dict:
        return samples.application(
            self.mostly(f"app_{self.number(200)}", None, "", "App_1"),
            event_time=self.plain_time(),
            customer_id=self.mostly(
                f"cust_{self.number(40)}", None, "", "cust_", "cust_1 "
            ),
            region_code=self.category("north", "south"),
            product_type=self.category(*schemas.PRODUCTS),
            requested_amount=self.mostly(
                self.choice((5500.0, 1000.0, 1.005, 0.125, 19.99)), None, -250.5, 1e11
            ),
            term_months=self.mostly(self.choice((6, 24, 60)), None, 0, -(2**31)),
            credit_score=self.mostly(
                self.choice((300, 619, 620, 719, 720, 800, 850)),
                None,
                299,
                851,
                2**31 - 1,
            ),
            risk_level=self.category("low", "medium", "high"),
            decision_status=self.choice(_STATUSES),
            approved_amount=self.mostly(
                self.choice((0.0, 500.0, 1000.0, 0.5)), None, -1.0, 1e9
            ),
            channel=self.category("web", "branch"),
            employee_review_flag=self.choice((True, False, None)),
            processing_time_sec=self.mostly(self.randrange(400) / 4, None, -3.0, 0.0),
        )

    def call(self, call_id: str | None) -> dict:
        return samples.call(
            call_id,
            call_time=self.plain_time(),
            client_id=self.mostly(
                f"client_{self.number(40)}", None, "", "client_", "cust_1", "Client_1"
            ),
            region_code=self.category("north", "south"),
            campaign_type=self.category("cash_loan", "deposit_offer"),
            call_status=self.category("answered", "answered", "missed", "Answered"),
            client_response=self.category(
                "interested", "no_answer", "callback_requested", "not_interested"
            ),
            duration_sec=self.mostly(
                self.choice((1, 64, HOUR // 2, HOUR, 2 * DAY)), None, 0, -5, 2**31 - 1
            ),
            follow_up_required=self.choice((True, False, None)),
        )

    def event(self) -> str:
        def generate_document() -> object:
            status = self.mostly(
                self.choice(("verified", "pending", "rejected")), None, "Verified", 1
            )
            return self.mostly(
                {"type": self.category(*schemas.DOCUMENT_TYPES), "status": status},
                None,
                {},
            )

        def generate_int_field(*common_values: int) -> object:
            return self.mostly(
                self.choice(common_values),
                None,
                "7",
                "",
                1.5,
                3_000_000_000,
                -1,
                [1],
                {"a": 1},
            )

        customer = {
            "customer_id": self.mostly(f"cust_{self.number(40)}", None, 7),
            "region": self.category("north"),
        }
        scoring = {
            "score": generate_int_field(600, 750),
            "risk_level": self.mostly(self.choice(("low", "high")), None, True),
        }
        return samples.event(
            self.mostly(f"loan_{self.number(90)}", None, "", "tab\there"),
            customer=self.mostly(customer, None, "cust_1", []),
            loan=self.mostly(
                {
                    "amount": generate_int_field(1000, 2**31 - 1),
                    "term_months": generate_int_field(12),
                },
                None,
                5,
            ),
            scoring=scoring,
            documents=self.mostly(
                [generate_document() for _ in range(self.randrange(4))],
                None,
                "none",
                {"type": "passport"},
            ),
            decision_status=self.choice(_STATUSES),
            submitted_at=self.mostly(
                samples.iso_timestamp(self.second()), *_EDGE_CASE_ISO_TIMESTAMPS
            ),
            **self.mostly(
                {}, {"note": "x"}, {"device": {"os": None, "a.b": [1]}}, {"Loan": 1.5}
            ),
        )

    def messages(self, count: int) -> list[dict]:
        offsets = {
            ("loans", 0): 0,
            ("loans", 1): 2**31 - 20,
            ("Loans", 0): -10,
            ("loans", 7): 5_000_000_000,
        }
        self.logged = self.with_repeats(
            [self.mostly(self.event(), *_INVALID_EVENT_PAYLOADS) for _ in range(count)]
        )
        rows = []
        for payload in self.logged:
            topic, partition = topic_partition = self.choice(list(offsets))
            offsets[topic_partition] += self.mostly(1, 2, 9, 1000)
            sent_at = self.second() + self.mostly(0, 0.000001, 0.9995)
            key = self.choice((None, b"loan_0", b"\xff"))
            rows.append(
                samples.message(
                    offsets[topic_partition],
                    payload,
                    sent_at,
                    partition,
                    topic=topic,
                    msg_key=key,
                )
            )
        return rows

    def damaged(self, row: dict, int_column: str) -> str:
        line = samples.csv_line(
            row
            | self.mostly(
                {},
                {int_column: "many"},
                {int_column: "1.5"},
                {int_column: "+7"},
                {int_column: "7,5"},
            )
        )
        return self.mostly(
            line,
            "",
            " \t",
            ",,,",
            ",".join(row),
            f"{line},extra",
            line.partition(",")[0] + ",",
        )

    def application_lines(self, count: int) -> list[dict]:
        records = [
            (self.choice(_FILE_NAMES), self.damaged(self.application(), "term_months"))
            for _ in range(count)
        ]
        return _number_lines(
            self.with_repeats(records), ",".join(schemas.APPLICATION.names)
        )

    def call_lines(self, count: int) -> list[dict]:
        records = [self.call(self.mostly(f"call_{i % 90}", None)) for i in range(count)]
        lines = [
            (self.choice(_FILE_NAMES[:3]), self.damaged(row, "duration_sec"))
            for row in records
        ]
        lines = self.with_repeats(lines)
        for file_name, start_id in zip(_FILE_NAMES[3:], (0, 380, 390)):
            lines += [
                (file_name, samples.csv_line(self.call(f"call_{start_id + i}")))
                for i in range(count // 5)
            ]
        return _number_lines(lines, ",".join(schemas.CALL.names))

    def event_lines(self, count: int) -> list[dict]:
        logged_payloads = [
            payload for payload in self.logged if payload and payload.endswith("}")
        ]
        lines = [
            (
                self.choice(_FILE_NAMES),
                self.mostly(self.event(), "", " {} ", *logged_payloads[:9]),
            )
            for _ in range(count)
        ]
        return _number_lines(
            self.with_repeats(lines)
            + [("B.csv", line) for line in _INVALID_LINES if count],
            None,
        )


def _number_lines(lines: list[tuple[str, str]], header: str | None) -> list[dict]:
    lines_by_file: dict[str, list[str]] = (
        {"nothing.csv": [""], "opening.csv": [header or ""]} if lines else {}
    )
    for file_name, line in lines:
        lines_by_file.setdefault(file_name, ["", header] if header else []).append(line)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
