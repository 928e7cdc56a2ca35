"""Detect and redact PII, such as email and IP addresses and phone, card and account numbers.

For each kind of PII, a regex finds candidate spans and a validator (a checksum, where one exists)
accepts or rejects them. A valid span starts with its recognizer's base score, which is raised by
supporting context words and lowered by opposing ones. Kinds prone to false positives have a base
score below the threshold, so they are reported only with supporting context.

All patterns run in linear time on any input. No shuffle is required.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray
from leadmill.llm.checksums import (
    is_card_number,
    is_iban,
    is_ipv4,
    is_ipv6,
    is_phone_number,
    is_routing_number,
    is_social_security_number,
)
from leadmill.llm.tasks import make_text_udf
from leadmill.parallel import repartition_if_small

DEFAULT_THRESHOLD = 0.5

_SUPPORT, _OPPOSITION = 0.35, 0.25
_REACH_BEFORE, _REACH_AFTER = 48, 24
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"

CandidateFinder = Callable[[str], Iterable[tuple[int, int]]]


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one ``kind`` of PII, applied to texts that contain a digit or an @.

    ``supporting`` and ``opposing`` are space-separated lists of lowercase context words. A span from
    a ``fallback`` recognizer is dropped if it is contained in another reported span.
    """

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    supporting: str = ""
    opposing: str = ""
    fallback: bool = False


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def make_regex_finder(pattern: str) -> CandidateFinder:
    """Return a finder that yields the spans of the leftmost non-overlapping matches of ``pattern``."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_find_email_domains = make_regex_finder(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN_PATTERN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b)")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backwards from each @ because a forward search is quadratic on long words."""
    prev_end = 0
    for at_index, end in _find_email_domains(text):
        min_start = max(prev_end, text.rfind("@", 0, at_index) + 1)
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_CHARACTERS))
        if start < at_index:
            yield start, (prev_end := end)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN spans.

    A match may include unrelated uppercase letters or digits after the IBAN, so trailing groups are
    dropped one at a time until it validates.
    """
    for match in _IBAN_PATTERN.finditer(text):
        candidate = match[1]
        while candidate and not is_iban(candidate):
            candidate = candidate.rpartition(" ")[0]
        if candidate:
            yield match.start(), match.start() + len(candidate)


_find_ipv4_addresses = make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_find_ipv6_addresses = make_regex_finder(
    r"(?<![\w:])[23][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
)
_find_digit_runs = make_regex_finder(r"[0-9](?:[ -]?[0-9]){11,}+")
# Also matches a card number that is followed by other digits, such as its expiry date.
_find_grouped_card_numbers = make_regex_finder(
    r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
)
_find_international_phones = make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]")
_find_local_phones = make_regex_finder(
    r"(?<![\w+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,4}+(?!\w)"
)
_find_formatted_ssns = make_regex_finder(
    r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])"
)
_find_unformatted_ssns = make_regex_finder(r"(?<![\w-])[0-9]{9}(?![\w-])")

# Context words that indicate a kind of PII or a non-PII number, in English, German, French and Spanish.
_EMAIL_CONTEXT_WORDS = "email mail contact kontakt courriel correo"
_IP_CONTEXT_WORDS = "ip ipv address host client server login adresse dirección"
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex cvv expires karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = "phone telephone tel call mobile cell fax telefon handy téléphone tél portable teléfono móvil"
_BANK_CONTEXT_WORDS = "iban bank account konto compte cuenta"
_VERSION_CONTEXT_WORDS = "version release build section versión"
_COMMERCE_CONTEXT_WORDS = "order invoice serial tracking isbn sku bestellung rechnung commande facture pedido factura"

# Kinds identifiable by format alone. Opposing context never lowers them below the default threshold.
HIGH_PRECISION_RECOGNIZERS = (
    Recognizer("email", _find_emails, bool, 0.9, _EMAIL_CONTEXT_WORDS, "git ssh scp"),
    Recognizer(
        "ip",
        _find_ipv4_addresses,
        is_ipv4,
        0.8,
        _IP_CONTEXT_WORDS,
        _VERSION_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        _find_digit_runs,
        is_card_number,
        0.8,
        _CARD_CONTEXT_WORDS,
        _COMMERCE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        _find_international_phones,
        is_phone_number,
        0.8,
        _PHONE_CONTEXT_WORDS,
        _COMMERCE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *HIGH_PRECISION_RECOGNIZERS,
    Recognizer(
        "iban", _find_ibans, is_iban, 0.7, _BANK_CONTEXT_WORDS, _COMMERCE_CONTEXT_WORDS
    ),
    Recognizer("ipv6", _find_ipv6_addresses, is_ipv6, 0.6, _IP_CONTEXT_WORDS),
    Recognizer(
        "embedded_card",
        _find_grouped_card_numbers,
        is_card_number,
        0.4,
        _CARD_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        _find_local_phones,
        is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
        _COMMERCE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "ssn",
        _find_formatted_ssns,
        is_social_security_number,
        0.3,
        "ssn social taxpayer",
        fallback=True,
    ),
    Recognizer(
        "routing_number",
        _find_unformatted_ssns,
        is_routing_number,
        0.2,
        "routing aba transit",
        fallback=True,
    ),
)


def find_pii(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    name: str = "pii",
) -> DataFrame:
    """Add an array column ``name`` with the PII spans in ``text`` that score at least ``threshold``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``score`` from
    0 to 1. Spans are sorted by start, with ties broken by the order of ``recognizers``.

    A null or empty text has no spans, and each invalid UTF-8 byte counts as one code point. All rows
    are preserved, including duplicates, and an existing ``name`` column is overwritten. Empty input
    returns no rows. Each text is searched in full, using about ten times its size in memory.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row_index, text in _iter_candidate_texts(texts):
            spans_by_row[row_index] = find_pii_spans(text, threshold, recognizers)
        fields = zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()))
        return pa.array(spans_by_row, pa.list_(pa.struct(fields)))

    detect_udf = make_text_udf(docs.sparkSession, detect_batch, _SPANS_SCHEMA)
    return repartition_if_small(docs).withColumn(name, detect_udf(F.col("text")))


def redact_pii(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a tag such as <EMAIL>.

    Overlapping spans are merged and use the first span's tag. A null text stays null, and other
    columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = texts.cast(pa.large_binary()).to_pylist()
        for row_index, text in _iter_candidate_texts(texts):
            parts, cursor = [], 0
            for span in find_pii_spans(text, threshold, recognizers):
                if span.start >= cursor:
                    parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
                cursor = max(cursor, span.end)
            redacted[row_index] = "".join([*parts, text[cursor:]]).encode(
                errors="surrogateescape"
            )
        return pa.array(redacted, pa.binary()).view(pa.string())

    redact_udf = make_text_udf(docs.sparkSession, redact_batch, "string")
    return repartition_if_small(docs).withColumn("text", redact_udf(F.col("text")))


def find_pii_spans(
    text: str,
    threshold: float = DEFAULT_THRESHOLD,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> list[Span]:
    """Return the PII spans in a single text, as described in ``find_pii``."""
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for start, end in recognizer.propose(text):
            if not recognizer.confirm(text[start:end]) or (
                recognizer.fallback and all(covered[start:end])
            ):
                continue
            if (
                score := _score_with_context(recognizer, text, start, end)
            ) >= threshold:
                spans.append(Span(recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield (row index, decoded text) for each text that contains a digit or an @."""
    text_bytes = RaggedArray.from_binary(texts)
    is_digit_or_at = text_bytes.holding(
        (text_bytes.values - ord("0") < 10) | (text_bytes.values == ord("@"))
    )
    for row_index in np.flatnonzero(is_digit_or_at.sums()):
        data = text_bytes.values[
            text_bytes.starts[row_index] : text_bytes.ends[row_index]
        ]
        yield row_index, data.tobytes().decode(errors="surrogateescape")


def _score_with_context(
    recognizer: Recognizer, text: str, start: int, end: int
) -> float:
    """Return the span's score, adjusted for words that lie entirely within its context window."""
    low = start - _REACH_BEFORE - 1
    high = end + _REACH_AFTER + 1
    matches = (
        *_WORD_PATTERN.finditer(text, max(low, 0), start),
        *_WORD_PATTERN.finditer(text, end, high),
    )
    context_words = {
        match[0].lower()
        for match in matches
        if low < match.start() and match.end() < high
    }
    score = recognizer.score
    if not context_words.isdisjoint(recognizer.supporting.split()):
        score += _SUPPORT
    if not context_words.isdisjoint(recognizer.opposing.split()):
        score -= _OPPOSITION
    return round(min(max(score, 0.0), 1.0), 2)
