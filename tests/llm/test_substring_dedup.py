from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadmill.llm import substring_dedup
from leadmill.llm.substring_dedup import remove_repeated_spans, mark_repeated_spans
from leadmill.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
)

PERIODIC_STRATEGY = st.lists(
    st.tuples(st.text("\x00ab", min_size=1, max_size=4), st.integers(1, 30)), max_size=5
)


def brute_force_substring_dedup(texts, min_length):
    seen, results = set(), []
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                [*map(tuple, spans)],
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


@given(
    PERIODIC_STRATEGY.map(
        lambda parts: "".join(pattern * repeats for pattern, repeats in parts).encode()
    )
    | st.binary(),
    st.integers(1, 40),
)
@settings(deadline=None, max_examples=400)
def test_suffix_and_lcp_arrays_match_naive_sort(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffixes = build_suffix_array(text, depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(text, suffixes, depth).tolist() == expected


@pytest.mark.parametrize("length", [100, 7])
def test_removed_spans_match_brute_force(spark, length):
    generator = TextGenerator(1)
    passage = generator.text(60)
    long_text = generator.text(20_000)
    digits = "".join(f"{i:03}" for i in range(100))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generator.text(30)} {passage[: generator.random.randint(80, 300)]} {generator.text(9)}"
            for _ in range(20)
        ),
        *(
            long_text,
            generator.edited(long_text, 50),
            f"{passage[::-1]} {passage[::-1]}",
        ),
        *("a" * 100, "b" * 101, "xyz" * 45, "\0" * 3000, "\0" * 99, "é" * 200),
        *(digits, digits[:99], digits[1:101], digits[150:200], digits[200:250]),
    ]
    result_df = mark_repeated_spans(documents(spark, texts), length)
    assert collect_sorted_tuples(
        result_df, "doc_id", "removed", "kept"
    ) == brute_force_substring_dedup(texts, length)


def test_heavily_duplicated_input_is_split_into_bounded_shards(spark, monkeypatch):
    generator = TextGenerator(2)
    max_shard_sizes = []
    original_judge_shards = substring_dedup._judge_shards
    base_text = generator.text(40)
    texts = [generator.edited(base_text, i % 3) for i in range(900)]

    def spy_judge_shards(sharded_df, *args):
        max_shard_sizes.append(
            max(
                size
                for _, size in sharded_df.groupBy("shard")
                .agg(F.sum(F.length("text")))
                .collect()
            )
        )
        return original_judge_shards(sharded_df, *args)

    monkeypatch.setattr(substring_dedup, "_judge_shards", spy_judge_shards)
    result_df = mark_repeated_spans(documents(spark, texts), 50, shard_bytes=20_000)
    assert collect_sorted_tuples(
        result_df, "doc_id", "removed", "kept"
    ) == brute_force_substring_dedup(texts, 50)
    assert len(max_shard_sizes) > 1 and max(max_shard_sizes) < 3 * 20_000


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = TextGenerator(3).text(50)
    docs = add_conflicting_columns(
        table(spark, [(None, text), (5, text), (5, text), (7, text)]),
        "kept",
        "rank",
        "start",
    )
    assert collect_sorted_tuples(
        mark_repeated_spans(docs), "doc_id", "kept", "rank"
    ) == [
        *[(5, text.encode(), "mine")] * 2,
        (7, b"", "mine"),
        (None, b"", "mine"),
    ]


def test_span_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = TextGenerator(4).text(50)
    texts = [f"é{passage}é", f"1ĩ{passage}è2", passage, None, ""]
    docs = add_conflicting_columns(documents(spark, texts), "removed", "bytes")
    deduplicated_df = remove_repeated_spans(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "1ĩ2"),
        (3, None),
        (4, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_repeated_spans(documents(spark, [])).collect() == []


def test_suffix_array_handles_long_single_byte_runs():
    text = np.frombuffer(b"b" * 2**20 + b"a" + b"b" * 3, np.uint8)
    starts = build_suffix_array(text, 8)
    prefixes = [text[start : start + 8].tobytes() for start in starts[:40]]
    assert prefixes == sorted(prefixes) and np.array_equal(
        np.sort(starts), np.arange(len(text))
    )


def test_long_single_byte_run_is_reduced_to_first_byte(spark):
    result_df = mark_repeated_spans(
        documents(spark, ["<" + "b" * 2**20 + ">", "b" * 150])
    )
    assert collect_sorted_tuples(result_df, "doc_id", "removed", "kept") == [
        (0, [(2, 2**20 + 1)], b"<b>"),
        (1, [(0, 150)], b""),
    ]
