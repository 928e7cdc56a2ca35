"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm import checksums
from leadmill.llm.pii import (
    Recognizer,
    find_pii,
    make_regex_finder,
    redact_pii,
    find_pii_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    reversed_digits = extract_digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(extract_digits(str(2 * digit))) for digit in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def found_in(text, **options):
    return [
        (span.kind, text[span.start : span.end])
        for span in find_pii_spans(text, **options)
    ]


TEXT_FRAGMENTS = [
    *"a@.-_+ ()é07\n",
    "b.c",
    "x@y.z",
    "00",
    "255",
    "256",
    "1.2",
    "000000",
    "4111 1111",
    "1111-1111",
]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "version "]), max_size=25).map("".join)
)
def test_high_confidence_pii_types_match_reference_regexes(text):
    assert [
        span[:3] for span in find_pii_spans(text) if span.kind in REFERENCE_RULES
    ] == plain_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        ("4111 1111 1111 1112", []),
        (
            "card 4111 1111 1111 1111 12 2030",
            [("embedded_card", "4111 1111 1111 1111")],
        ),
        ("4111 1111 1111 1111 12 2030", []),
        (
            "to GB82 WEST 1234 5698 7654 32 BIC X",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            "NO9386011117947 BE68539007547034",
            [("iban", "NO9386011117947"), ("iban", "BE68539007547034")],
        ),
        ("GB83 WEST 1234 5698 7654 32", []),
        (
            "from 2001:db8::8a2e:370:7334 at 12:30:45",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
        ("Call (202) 555-0143.", [("local_phone", "(202) 555-0143")]),
        ("Call +1 (202) 555-0143.", [("phone", "+1 (202) 555-0143")]),
        ("Hotel 202 555 0143", []),
        ("SSN: 219-09-9999", [("ssn", "219-09-9999")]),
        ("SSN: 666-09-9999, part 219-00-9999", []),
        ("routing 123456780, not 123456789", [("routing_number", "123456780")]),
        ("123456780", []),
    ],
)
def test_matches_are_filtered_by_checksum_and_context(text, expected):
    assert found_in(text) == expected


def test_checksums_reject_single_digit_errors():
    for is_valid, number in [
        (checksums.is_card_number, "4111111111111111"),
        (checksums.is_iban, "DE89370400440532013000"),
        (checksums.is_routing_number, "123456780"),
    ]:
        variants = {
            f"{number[:i]}{digit}{number[i + 1 :]}"
            for i in range(2, len(number))
            for digit in range(10)
        }
        assert set(filter(is_valid, variants)) == {number}


def test_context_words_adjust_confidence_score():
    def get_score(prefix, suffix=""):
        return find_pii_spans(f"{prefix} 10.1.2.3 {suffix}")[0].score

    assert (
        get_score("Version")
        < get_score("")
        < get_score("Server")
        == get_score("", "(host)")
        <= 1
    )
    assert (
        get_score("server" + " and so on" * 9)
        == get_score("", "x" * 18 + " hostile")
        == get_score("")
    )
    assert found_in("version 10.1.2.3", threshold=0.6) == []


@pytest.mark.parametrize(
    "unit", [*"a10 ", "1 ", "1.", "+1 ", "a@", "@a.", " @a.b", "AB12 ", "2001:"]
)
def test_long_adversarial_input_runs_in_linear_time(unit):
    start_time = time.process_time()
    matches = found_in(
        "+1" + unit * (300_000 // len(unit)) + "; write to ann@mail.example"
    )
    assert matches[-1] == ("email", "ann@mail.example")
    assert time.process_time() - start_time < 20


def test_span_offsets_are_code_points_from_start_of_text(spark):
    long_text = TextGenerator().text(50_000) + " +49 30 5550 1234"
    texts = [
        *EDGE_CASE_TEXTS,
        "🙂é bo@x.example 10.0.0.1",
        long_text,
        "+0 0000 0000 000",
    ]
    actual = sorted(find_pii(documents(spark, texts)).collect())
    assert [[span[:3] for span in row.pii] for row in actual] == list(
        map(plain_spans, texts)
    )


def test_redaction_preserves_all_rows_and_columns(spark):
    rows = [(1, "é bo@10.0.0.1, +1 202 555 0143!")] * 2 + [
        (None, None),
        (2, ""),
        (3, "clean 42"),
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "pii")
    assert redact_pii(docs_df).columns == find_pii(docs_df).columns == docs_df.columns
    assert collect_sorted_tuples(redact_pii(docs_df), "doc_id", "text") == [
        (1, "é <EMAIL>, <PHONE>!"),
        (1, "é <EMAIL>, <PHONE>!"),
        (2, ""),
        (3, "clean 42"),
        (None, None),
    ]


def test_malformed_byte_counts_as_one_code_point_and_is_preserved(spark):
    docs_df = spark.sql("SELECT string(x'ff20') || 'a@b.c' AS text")
    assert find_pii(docs_df).select("pii").first().pii[0][:3] == ("email", 2, 7)
    assert collect_sorted_tuples(redact_pii(docs_df).selectExpr("binary(text)")) == [
        (b"\xff <EMAIL>",)
    ]


def test_redacts_with_custom_recognizer(spark):
    badge_recognizer = Recognizer(
        "badge",
        make_regex_finder("[0-9]{5}"),
        checksums.passes_luhn,
        0.3,
        supporting="badge",
    )
    redacted_df = redact_pii(
        documents(spark, ["badge 12344", "badge 12345", "12344"]),
        recognizers=[badge_recognizer],
    )
    assert collect_sorted_tuples(redacted_df) == [
        (0, "badge <BADGE>"),
        (1, "badge 12345"),
        (2, "12344"),
    ]


def test_handles_empty_input_and_avoids_shuffle(spark):
    assert (
        find_pii(documents(spark, [])).collect()
        == redact_pii(documents(spark, [])).collect()
        == []
    )
    assert "Exchange" not in get_physical_plan(find_pii(documents(spark, ["a"])))
