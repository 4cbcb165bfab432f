"""Finding and masking personal data.

Regular expressions propose spans, validators confirm them (Luhn for cards,
mod-97 for IBANs, part ranges for IP addresses), and words nearby adjust
the score of what is left uncertain.  Patterns are written so that a text of
any length is searched in linear time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callstar.llm.tables import documents

MIN_SCORE = 0.5
CONTEXT_CHARS = 40


class Span(NamedTuple):
    """A find: code points ``start`` to ``end`` (exclusive) of the text."""

    start: int
    end: int
    kind: str
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN's check digits fit its country and account."""
    text = re.sub(" ", "", iban)
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


_NOT_DIGIT = re.compile(r"[^0-9]")


def _digits(match: str) -> str:
    return _NOT_DIGIT.sub("", match)


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = _digits(match)
    return 14 <= len(digits) <= 19 and luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(_digits(match)) <= 15


_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping matches, found from each ``@`` outwards."""
    free = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at) if at > free and text[at - 1] in _LOCAL_CHARS else None
        if domain:
            start = at
            while start > free and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", at + 1)


# Runs of digits are entered only at their first digit and never given back.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

BASE_KINDS = ("email", "ip", "card", "phone")


def base_spans(text: str) -> list[Span]:
    """Emails, IP addresses, cards and international phone numbers."""
    found = [Span(a, b, "email", 0.9) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for kind, pattern, confirm, score in (
            ("ip", _IP, _is_ip, 0.7), ("card", _CARD, _is_card, 0.9), ("phone", _PHONE, _is_phone, 0.7),
        ):
            found += [Span(*m.span(), kind, score) for m in pattern.finditer(text) if confirm(m[0])]
    return found


class Proposal(NamedTuple):
    """A pattern whose matches need a validator or a word nearby to count."""

    kind: str
    pattern: re.Pattern
    confirm: object
    score: float
    context: re.Pattern


# Spans without a fixed shape of their own: the score is what the form alone is worth,
# and a context word within CONTEXT_CHARS before or after the span adds 0.4.
PROPOSALS = (
    Proposal("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
             mod97, 0.8, re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I)),
    Proposal("national_id", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
             None, 0.3, re.compile(r"\b(?:ssn|social security|national id|tax id)\b", re.I)),
    Proposal("local_phone", re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{4}(?![0-9-])"),
             None, 0.3, re.compile(r"\b(?:phone|tel|call|mobile|cell|fax)\b", re.I)),
    Proposal("secret", re.compile(r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{16,64})(?![A-Za-z0-9])"),
             lambda m: not m.isdigit(), 0.3, re.compile(r"\b(?:password|passwd|secret|token|api[ _-]?key|access key|AKIA[0-9A-Z]{16})\b")),
)
KINDS = BASE_KINDS + tuple(p.kind for p in PROPOSALS)


def added_spans(text: str, taken: list[Span]) -> list[Span]:
    """Proposals that reach :data:`MIN_SCORE` and overlap none of ``taken``."""
    found: list[Span] = []
    if not _DIGIT.search(text):
        return found
    covered = bytearray(len(text))
    for span in taken:
        covered[span.start:span.end] = b"x" * (span.end - span.start)
    for p in PROPOSALS:
        for match in p.pattern.finditer(text):
            start, end = match.span()
            if p.confirm and not p.confirm(match[0]):
                continue
            near = text[max(0, start - CONTEXT_CHARS):end + CONTEXT_CHARS]
            score = p.score + (0.4 if p.context.search(near) else 0.0)
            if score >= MIN_SCORE and covered.find(b"x", start, end) < 0:
                covered[start:end] = b"x" * (end - start)
                found.append(Span(start, end, p.kind, score))
    return found


def find_spans(text: str | None) -> list[Span]:
    """All spans of personal data in the whole text, by start and then kind; null holds none."""
    if not text:
        return []
    base = base_spans(text)
    return sorted(base + added_spans(text, base), key=lambda s: (s.start, KINDS.index(s.kind)))


def masked(text: str | None) -> str | None:
    """The text with each find replaced by its kind in angle brackets; overlapping finds share one mark."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked, and ``n_chars`` (if there is one) counted anew where it was."""

    def replaced(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
        at = batch.schema.get_field_index(name)
        return batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))

    def mask(batches):
        for batch in batches:
            before = batch.column("text").to_pylist()
            after = [masked(t) for t in before]
            if "n_chars" in batch.schema.names:
                counts = batch.column("n_chars").to_pylist()
                batch = replaced(batch, "n_chars", [n if a == b else len(b) for n, a, b in zip(counts, before, after)])
            yield replaced(batch, "text", after)

    return docs.mapInArrow(mask, docs.schema)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many emails, IP addresses, cards and phone numbers it holds, and where every find lies.

    base_sha256 is the digest of the finds of those four kinds, written as
    ``kind:start:end`` and joined by commas; ``spans`` lists all finds.
    """

    def report(batches):
        for batch in batches:
            finds = [find_spans(t) for t in batch.column("text").to_pylist()]
            base = [[s for s in spans if s.kind in BASE_KINDS] for spans in finds]
            columns = {"doc_id": batch.column("doc_id")}
            for kind in BASE_KINDS:
                columns[f"n_{kind}"] = pa.array([sum(s.kind == kind for s in spans) for spans in base], pa.int64())
            columns["base_sha256"] = pa.array([hashlib.sha256(_joined(s).encode()).hexdigest() for s in base], pa.string())
            columns["spans"] = pa.array([_joined(s) for s in finds], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    counts = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return docs.mapInArrow(report, f"doc_id bigint, {counts}, base_sha256 string, spans string")
