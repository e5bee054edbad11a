"""Detect and mask personally identifiable information (PII).

A single Aho-Corasick pass finds anchors: at-signs, digit pairs, IBAN prefixes, URL schemes and context keywords.
A small parser then expands each anchor to the full value and validates it. Matching is only attempted at anchors, so
runtime is linear in the text length, even for input that would make a regex search restart at every character.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, make_valid_utf8

from lendmill.llm.tasks import make_arrow_udf
from lendmill.operators.rows import with_column_evaluated_once

type Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Suffix added to the kind when a value is extracted from a longer run of numbers.
_IN_RUN = "_in_run"
# Card number formats: contiguous digits, 4-6-5, or 4-4-4-4 when not part of a longer run of four-digit groups.
_CARD_LAYOUT = re.compile(
    r"(?<![0-9])(?=[3-6])(?:[0-9]{13,19}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
    r"|(?<![0-9]-)[0-9]{4}(?:-[0-9]{4}){3}(?!-[0-9])"
    r"|(?<!(?<![0-9-])[0-9]{4} )[0-9]{4}(?: [0-9]{4}){3}(?! [0-9]{4}(?![0-9-])))(?![0-9])"
)
# Maximum formatted lengths in characters, including spaces.
_LONGEST_PHONE_NUMBER, _LONGEST_IBAN = 32, 42


@dataclass(frozen=True)
class _Parser:
    """Rules for one PII kind: scan left from an anchor over ``lead`` characters, match ``shape``, then validate.

    If ``shape`` has a group named ``value``, only that group is PII and the rest is context. A match can extend into
    an adjacent number and fail validation. ``cut_out`` then extracts the valid values from the matched text.
    """

    anchors: tuple[str, ...]
    shape: re.Pattern
    lead: str = ""
    is_valid: Callable[[str], bool] = bool
    cut_out: Callable[[str], Iterator[tuple[int, int]]] | None = None


def _expand_combinations(*choices: Iterable[str]) -> tuple[str, ...]:
    return tuple(map("".join, product(*choices)))


def _case_variants(*words: str) -> tuple[str, ...]:
    return tuple(
        {
            variant
            for word in words
            for variant in (word, word.upper(), word.title(), word.capitalize())
        }
    )


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _find_card_spans(run: str) -> Iterator[tuple[int, int]]:
    """Find the spans of valid card numbers in a run that contains other numbers, such as an expiry date."""
    return (
        match.span()
        for match in _CARD_LAYOUT.finditer(run)
        if _is_card_number(match[0])
    )


def _find_longest_valid_prefix(
    is_valid: Callable[[str], bool], longest: int, run: str
) -> Iterator[tuple[int, int]]:
    """Yield the span of the longest valid prefix that ends at a space, if any."""
    prefix = run[: longest + 1]
    while prefix := prefix.rpartition(" ")[0].rstrip(" ().-"):
        if is_valid(prefix):
            yield 0, len(prefix)
            return


def _is_account_number(value: str) -> bool:
    """Return whether the value is all digits, or an IBAN of 15 to 34 characters with a valid checksum."""
    compact = value.replace(" ", "")
    remainder = (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )
    return compact.isdigit() or (15 <= len(compact) <= 34 and remainder == 1)


def _is_secret(value: str) -> bool:
    """Return whether the value contains a digit, which rules out ordinary prose after a keyword."""
    return bool(_extract_digits(value))


_PARSERS = {
    "email": _Parser(
        ("@",),
        re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"),
        lead=string.ascii_letters + string.digits + "._%+-",
    ),
    "ip": _Parser(
        _expand_combinations(string.digits, ".", string.digits),
        re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
        lead=string.digits,
        is_valid=_is_ip_address,
    ),
    "card": _Parser(
        _expand_combinations(string.digits, ("", " ", "-"), string.digits),
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        is_valid=_is_card_number,
        cut_out=_find_card_spans,
    ),
    "phone": _Parser(
        _expand_combinations("+", string.digits),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_valid=_is_phone_number,
        cut_out=partial(
            _find_longest_valid_prefix, _is_phone_number, _LONGEST_PHONE_NUMBER
        ),
    ),
    "login": _Parser(
        ("://",), re.compile(r"://(?P<value>[^\s/?#@:]{1,256}:[^\s/?#@]{1,256})@")
    ),
    "address": _Parser(
        _case_variants("address", "lives at", "ship to"),
        re.compile(
            r"\b(?i:address(?: is)?|lives at|ship to):? {1,3}"
            r"(?P<value>[0-9]{1,5}[A-Za-z]?(?: [\w.'-]{1,30}){1,4} (?i:street|st|avenue|ave|road|rd|lane|drive|way))\b"
        ),
    ),
    "account": _Parser(
        _case_variants("iban", "account", "acct")
        + _expand_combinations(
            string.ascii_uppercase, string.ascii_uppercase, string.digits
        ),
        re.compile(
            r"\b(?:(?i:(?:iban|account|acct)\.?(?: number| no\.?)?(?: is)?)[\s:#=]{1,4}|(?=[A-Z]))"
            r"(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{6,20})\b"
        ),
        is_valid=_is_account_number,
        cut_out=partial(_find_longest_valid_prefix, _is_account_number, _LONGEST_IBAN),
    ),
    "secret": _Parser(
        _case_variants("password", "secret", "token", "api_key"),
        re.compile(
            r"""(?i:password|secret|token|api_key)["']? ?[:=] ?["']?(?P<value>[^\s"',;]{8,512})"""
        ),
        is_valid=_is_secret,
    ),
}

KINDS = (
    *_PARSERS,
    *(kind + _IN_RUN for kind, parser in _PARSERS.items() if parser.cut_out),
)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``spans`` column of PII matches: ``kind``, plus ``start`` and exclusive ``end`` offsets in code points.

    Spans are ordered as in ``KINDS``, then by start. Each kind reports its leftmost non-overlapping matches, and
    a value that fails validation produces no span of that kind. A card number, phone number or IBAN adjacent to other
    numbers or uppercase letters is extracted as ``card_in_run``, ``phone_in_run`` or ``account_in_run``. A plain
    account number requires a context keyword, while an IBAN only needs a valid checksum. Spans of different kinds may
    overlap. Rows are processed independently, including duplicates and null ids. Null or empty text has no spans.

    Texts are never truncated, and empty input produces empty output. Other columns pass through unchanged, including
    nulls, unless overwritten by an output column of the same name.
    """
    find_spans_udf = make_arrow_udf(
        documents.sparkSession,
        _find_spans_batch,
        "array<struct<kind string, start int, end int>>",
    )
    return with_column_evaluated_once(
        documents, "spans", find_spans_udf(make_valid_utf8("text"))
    )


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders like ``<EMAIL>``, merging overlapping spans and preserving nulls."""
    mask_udf = make_arrow_udf(documents.sparkSession, _mask_batch, "string")
    return documents.withColumn(
        "text", coalesce(mask_udf(make_valid_utf8("text")), "text")
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text. See ``find_personal_data`` for the matching rules."""
    spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    cursors = dict.fromkeys(KINDS, 0)
    for last_index, (length, kinds) in _build_automaton().iter(text):
        for kind in kinds:
            parser, start = _PARSERS[kind], last_index + 1 - length
            while start > cursors[kind] and text[start - 1] in parser.lead:
                start -= 1
            if start >= cursors[kind] and (match := parser.shape.match(text, start)):
                cursors[kind], group = match.end(), match.lastgroup or 0
                if parser.is_valid(match[group]):
                    spans_by_kind[kind].append((kind, *match.span(group)))
                elif parser.cut_out:
                    run_kind, offset = kind + _IN_RUN, match.start(group)
                    spans_by_kind[run_kind] += [
                        (run_kind, offset + begin, offset + end)
                        for begin, end in parser.cut_out(match[group])
                    ]
    return [span for spans in spans_by_kind.values() for span in spans]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    kinds_by_anchor = defaultdict(list)
    for kind, parser in _PARSERS.items():
        for anchor in parser.anchors:
            kinds_by_anchor[anchor].append(kind)
    automaton = ahocorasick.Automaton()
    for anchor, kinds in kinds_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    return pa.array([find_spans(text or "") for text in texts.to_pylist()], _SPANS_TYPE)


def _mask_batch(texts: pa.Array) -> pa.Array:
    """Mask a batch of texts, returning null for those without PII to avoid serializing them back to the JVM."""
    return pa.array([_mask_text(text or "") for text in texts.to_pylist()], pa.string())


def _mask_text(text: str) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.removesuffix(_IN_RUN).upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if parts else None
