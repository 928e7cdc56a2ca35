from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.arrays import MAX_SLICE_ROWS, RaggedArray, iter_bounded_slices
from leadmill.llm.counting import Bitmap, compute_histogram
from leadmill.llm.hashing import HashTable, mix64, shingles, sliding_hashes, hash_words
from tests.llm.corpus import documents, words_of

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAbé \n\x00", max_size=40), max_size=6)


def has_same_equivalence_classes(hashes, values) -> bool:
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@given(TEXTS_STRATEGY, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    actual = shingles(
        hash_words(RaggedArray.from_binary(pa.array(texts, pa.string()))), width
    )
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert actual.lengths.tolist() == [*map(len, expected)]
    assert has_same_equivalence_classes(actual.values.tolist(), sum(expected, []))


@given(st.text("ab", max_size=90), st.integers(1, 40))
@settings(deadline=None)
def test_sliding_hashes_match_iff_bytes_match(text, width):
    hashes = sliding_hashes(np.frombuffer(text.encode(), np.uint8), width)
    assert has_same_equivalence_classes(
        hashes.tolist(), [text[i : i + width] for i in range(len(text) - width + 1)]
    )


def test_full_hash_table_finds_only_inserted_keys():
    keys = mix64(np.arange(2048, dtype=np.uint64))
    values, found = HashTable.of(keys[:1024], np.arange(1, 1025)).get(keys)
    assert values.tolist() == [*range(1, 1025), *[0] * 1024]
    assert found.tolist() == [True] * 1024 + [False] * 1024


def test_slices_are_bounded_without_splitting_texts():
    texts = pa.array(["x" * 30, None, "x" * 500, "x" * 60, "x" * 60, *[""] * 600])
    bounds = [
        (row_slice.start, row_slice.stop)
        for row_slice in iter_bounded_slices(texts, 100)
    ]
    assert bounds == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 4 + MAX_SLICE_ROWS),
        (4 + MAX_SLICE_ROWS, 605),
    ]


def test_histogram_sums_counts_across_tasks(spark):
    def compute_cells(batch):
        return batch["doc_id"].to_numpy() ** 2 % 4096

    def build_count_batch(first_cell, counts, total):
        indices = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "cell": first_cell + indices,
                "count": counts[indices],
                "total": np.full(len(indices), total),
            }
        )

    histogram_df = compute_histogram(
        documents(spark, [""] * 3000),
        compute_cells,
        4096,
        build_count_batch,
        "cell long, count long, total long",
    )
    expected = Counter(doc_id**2 % 4096 for doc_id in range(3000))
    assert sorted(map(tuple, histogram_df.collect())) == sorted(
        (*entry, 3000) for entry in expected.items()
    )
    assert np.flatnonzero(
        Bitmap.gather(histogram_df, 4096).holds(np.arange(4096))
    ).tolist() == sorted(expected)
