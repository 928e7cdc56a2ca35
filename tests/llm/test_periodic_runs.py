import re
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm import periodic_runs
from leadmill.llm.periodic_runs import collapse_runs, find_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_periodic_runs(words, min_length=12):
    """Find runs by brute force: for each period, take the maximal spans between mismatching words."""
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        mismatches = [
            i for i in range(len(words) - period) if words[i] != words[i + period]
        ]
        for prev_mismatch, next_mismatch in pairwise(
            [-1, *mismatches, len(words) - period]
        ):
            if (length := next_mismatch - prev_mismatch - 1 + period) >= max(
                min_length, 2 * period
            ):
                period_by_span.setdefault((prev_mismatch + 1, length), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_retained_words(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def searched(texts, min_length=12):
    rows = periodic_runs._compute_repetition(
        pa.array(texts, pa.string()), min_length
    ).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], words_in(row["collapsed"]))
        for row in rows
    ]


def compute_expected(texts, min_length=12):
    word_lists = map(words_in, texts)
    return [
        (
            runs := reference_periodic_runs(words, min_length),
            reference_retained_words(words, runs),
        )
        for words in word_lists
    ]


def fibonacci(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


def thue_morse(length):
    return " ".join("ab"[i.bit_count() % 2] for i in range(length))


def test_runs_match_reference_implementation(spark):
    generator = TextGenerator()
    periodic_texts = [
        f"{generator.text(9)} {f'{generator.text(period)} ' * repeats}{generator.text(4)}"
        for period in (1, 2, 5, 6, 7, 11, 12, 13, 24, 50)
        for repeats in (1, 2, 3, 12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *periodic_texts,
        fibonacci(400),
        thue_morse(400),
        ("a b " * 40 + "a ") * 3,
    ]
    actual = sorted(
        find_runs(documents(spark, texts)).select("doc_id", "repetition.*").collect()
    )
    assert [(row.runs, words_in(row.collapsed)) for row in actual] == compute_expected(
        texts
    )


def repetitions(parts):
    return st.builds(
        lambda fragments, n: "".join(fragments) * n,
        st.lists(parts, max_size=3),
        st.integers(1, 9),
    )


nested = st.recursive(st.text("abc", min_size=1, max_size=3), repetitions, max_leaves=8)


@settings(max_examples=300, deadline=None)
@given(st.lists(nested, min_size=1, max_size=4), st.integers(2, 15))
def test_nested_runs_match_reference_for_any_min_length(letter_sequences, min_length):
    texts = [" ".join(text[:240]) for text in letter_sequences]
    assert searched(texts, min_length) == compute_expected(texts, min_length)


def test_runs_do_not_cross_document_boundaries():
    assert [
        runs
        for runs, _ in searched(
            ["a " * 11, "a " * 11, "a " * 12, "A a " * 3 + "a " * 6]
        )
    ] == [[], [], [(0, 12, 1)], []]


@pytest.mark.parametrize(
    "text",
    [
        "a " * 100_000,
        fibonacci(100_000),
        ("a b " * 25_000 + "a ") * 2,
        " ".join(Random(0).choices("ab", k=100_000)),
    ],
    ids=["one word", "fibonacci", "two long runs", "two words at random"],
)
def test_seed_count_is_linear_in_text_length(monkeypatch, text):
    seed_counts = []
    original_diagonals = periodic_runs._diagonals
    monkeypatch.setattr(
        periodic_runs,
        "_diagonals",
        lambda *args: seed_counts.append(len(args[-1])) or original_diagonals(*args),
    )
    assert searched([text])[0][0]
    assert max(seed_counts) <= 200_000


def test_each_span_is_extended_once(monkeypatch):
    extend_calls = []
    original_extend = periodic_runs._extend
    monkeypatch.setattr(
        periodic_runs,
        "_extend",
        lambda *args: extend_calls.append(args) or original_extend(*args),
    )
    assert searched(["one two three " * 500])[0][0] == [(0, 1500, 3)]
    assert len(extend_calls) == 2


def test_collapse_runs_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, "Title\n\n" + "buy now\t" * 9 + "end\n"),
        *[(1, "x " * 12)] * 2,
        (None, None),
        (2, ""),
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "repetition", "collapsed")
    collapsed_df = collapse_runs(docs_df)
    assert collapsed_df.columns == docs_df.columns
    assert collect_sorted_tuples(collapsed_df, "doc_id", "text", "repetition") == [
        (1, "Title\n\nbuy now\tend\n", "mine"),
        (1, "x ", "mine"),
        (1, "x ", "mine"),
        (2, "", "mine"),
        (None, None, "mine"),
    ]
    assert find_runs(docs_df).columns == docs_df.columns


def test_malformed_bytes_pass_through(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT repeat(string(x'ff20'), 14) AS text")
    assert collect_sorted_tuples(collapse_runs(docs_df).selectExpr("hex(text)")) == [
        ("FF20",)
    ]


def test_handles_empty_input_avoids_shuffle_and_validates_min_length(spark):
    assert find_runs(documents(spark, [])).collect() == []
    assert "Exchange" not in get_physical_plan(find_runs(documents(spark, ["a"])))
    with pytest.raises(ValueError, match="two words"):
        find_runs(documents(spark, []), min_length=1)
