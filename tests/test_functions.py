import json
from datetime import date, datetime
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.functions import json_records
from leadmill.functions.names import company_key, first_name, last_name
from leadmill.functions.similarity import lcs_length, letter_mask
from leadmill.functions.text import squeeze, strip
from leadmill.functions.times import timestamp_literal, utc_day
from leadmill.operators.matching import score_pairs
from tests import brute_force
from tests.support import columns, june_datetime, collect_dicts

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, values):
    df = columns(spark, value=pa.array(values, None if any(values) else pa.string()))
    return [
        row["result"]
        for row in collect_dicts(df.select(column_fn("value").alias("result")))
    ]


def test_company_key_normalizes_names(spark):
    expected_keys = {
        "Acme, Inc.": "acme",
        "ACME Holdings Group LLC": "acme",
        "Acme L.L.C.": "acme",
        "Acme L L L C": "acme l",
        "Acme SA": "acme",
        "Acme S.A.": "acme s a",
        "Fiasco": "fiasco",
        "Group Alpha": "group alpha",
        "The Company": "the",
        "R&D Corp.": "r d",
        "data_co": "data_co",
        "Café Müller GmbH": "café müller",
        "Cafe\N{COMBINING ACUTE ACCENT}s": "cafe s",
        "ΟΔΟΣ Ltd": "οδος",
        "\tAcme  Labs\n": "acme labs",
        "𠮷野家 Co": "𠮷野家",
        "Acme" + " co" * 5000: "acme",
        "Group Inc": "",
        "---": "",
        None: "",
    }
    assert apply(spark, company_key, list(expected_keys)) == list(
        expected_keys.values()
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from([*"aÉİ_.& \n", "co", " l", " c", " inc"])), min_size=40
    )
)
def test_company_key_is_idempotent(spark, names):
    keys = apply(spark, company_key, ["".join(parts) for parts in names])
    assert apply(spark, company_key, keys) == keys


def test_whitespace_handling_matches_python(spark):
    texts = [f"{c}a{c}{c}b{c}" for c in map(chr, [*range(0x2100), 0x3000, 0xFEFF])]
    assert apply(spark, strip, texts) == [text.strip() for text in texts]
    assert apply(spark, squeeze, texts) == [" ".join(text.split()) for text in texts]


def test_splits_first_and_last_names(spark):
    names = [" Ada  van\x1cDam ", "Ada", "\xa0", None]
    assert apply(spark, first_name, names) == ["Ada", "Ada", "", ""]
    assert apply(spark, last_name, names) == ["van Dam", "", "", ""]


def test_utc_day_truncates_to_utc_date(spark):
    timestamps = [
        june_datetime(2),
        june_datetime(2, microseconds=-1),
        datetime.fromisoformat("1969-12-31T23:59:59.5Z"),
    ]
    assert apply(spark, utc_day, timestamps) == [
        date(2025, 6, 2),
        date(2025, 6, 1),
        date(1969, 12, 31),
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2025, 6, 9))


def test_score_pairs_matches_known_scores(spark):
    cases = [
        ("acme", "acmes", 4, False),
        ("datawork", "dataworks", 8, True),
        ("brightpath", "brightpatz", 9, True),
        ("bluestone", "bluestona", 8, False),
        ("data labs", "labs data", 4, False),
        ("northwind", "northwindai", 9, True),
        ("northwind", "northwindaiio", 9, False),
        ("acme", "", 0, False),
        ("acme", None, None, None),
    ]
    pairs_df = columns(
        spark, a=[case[0] for case in cases], b=[case[1] for case in cases]
    )
    scored_rows = score_pairs(pairs_df, "a", "b").collect()
    assert [(row.a, row.b, row.lcs, row.is_match) for row in scored_rows] == cases
    assert scored_rows[2].score == 90


def test_lcs_length_matches_brute_force_and_satisfies_bitmask_bound(spark):
    rng = Random(0)
    pairs = [("ab" * 100 + "c" * 150, "d" * 120 + "ba" * 90)]
    for alphabet in ("ab", "abcdefgh ", "aé𠮷" + chr(0xFFFF)):
        for _ in range(300):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 30)))
            pairs.append(
                (text, brute_force.misspell(rng, text, rng.randint(0, 20), alphabet))
            )
    a, b = map(list, zip(*pairs))
    result_df = columns(spark, a=a, b=b).select(
        "*", lcs_length("a", "b"), *map(letter_mask, "ab")
    )
    for left, right, lcs, left_mask, right_mask in result_df.collect():
        assert lcs == brute_force.common_length(left, right), (left, right)
        assert (left_mask & ~right_mask & (2**64 - 1)).bit_count() <= len(left) - lcs


def test_json_members_accepts_only_a_single_strict_json_object(spark):
    # These inputs are intentionally malformed or not JSON objects.
    invalid = [
        '{"a": 1} thanks',
        '{"a": 1}{"b": 2}',
        '{"a": 1}, {"b": 2}',
        '{"a": 1}, {"end": ""}]}',
        '{"a": 1}], "b": [2',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": Infinity}',
        '{"a": 01}',
        '{"a": +1}',
        '{"a": 1.}',
        '{"a": tru, "b": 1}',
        '{"a": "x\ny"}',
        '{"a": "\\x"}',
        '{"a": [1,]}',
        '{"a": {"b": tru}}',
        '{"a": 1 /* c */}',
        '{"a": "cut',
        '{"a": 1',
        '{"a": [1',
        '[{"a": 1}]',
        '"a"',
        "1",
        "null",
        " ",
        '\xa0{"a": 1}',
        chr(0xFEFF) + '{"a": 1}',
    ]
    assert apply(spark, json_records.json_members, invalid) == [None] * len(invalid)
    valid = [
        "{}",
        ' \r\n\t{"a": {"b": 1, "b": 2}, "a": null}\n',
        json.dumps({"a": '"\\' * 100_000}),
    ]
    assert list(map(len, apply(spark, json_records.json_members, valid))) == [0, 2, 1]


def test_json_literal_edge_cases(spark):
    cases = [
        ("9" * 5000, True, None, True),
        ("-0", True, 0, False),
        ("1e2", False, None, True),
        ("0E+5", False, None, False),
        ("1e400", False, None, True),
        ("[ \n]", False, None, False),
        ('"\\u0000"', False, None, True),
    ]
    texts = [f'{{"\\u0078": {literal}}}' for literal, *_ in cases]
    parsed_df = columns(spark, text=texts).select(
        json_records.json_members("text").alias("members")
    )
    token = json_records.get_member("members", "x")
    accessors = json_records.is_integer, json_records.as_integer, json_records.as_flag
    assert parsed_df.select(*(accessor(token) for accessor in accessors)).collect() == [
        case[1:] for case in cases
    ]


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
    | st.sampled_from(["12", "false", "'", "[]", 12.0, -0.0, 2**63 - 1, 2**63]),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(), children, max_size=2),
    max_leaves=3,
)


@HYPOTHESIS_SETTINGS
@given(st.lists(JSON_VALUES, min_size=40), st.sampled_from([None, 1]))
def test_get_member_uses_last_duplicate_key_and_preserves_type(spark, values, indent):
    texts = [
        f'{{"x": 7, "X": 8, "x": {json.dumps(value, indent=indent)}}}'
        for value in values
    ]
    parsed_df = columns(spark, text=texts).select(
        json_records.json_members("text").alias("members")
    )
    token = json_records.get_member("members", "x")
    typed_df = parsed_df.select(
        *(
            as_type(token)
            for as_type in (
                json_records.as_integer,
                json_records.as_string,
                json_records.as_flag,
            )
        )
    )
    for value, (integer, string, flag) in zip(values, typed_df.collect(), strict=True):
        assert integer == (
            value if type(value) is int and -(2**63) <= value < 2**63 else None
        )
        assert string == (value if isinstance(value, str) else None)
        assert flag == bool(value)
