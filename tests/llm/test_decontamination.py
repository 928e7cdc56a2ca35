from collections import Counter
from math import log

import numpy as np
import pytest

from leadmill.llm import decontamination
from leadmill.llm.decontamination import drop_contaminated, find_leaks, unsearched_items
from leadmill.llm.simhash import HammingIndex, window_simhashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
)

# All benchmark items in this module are synthetic.
ITEM_SCHEMA = "item_id bigint, text string"


def test_window_simhash_is_bitwise_majority_of_features():
    features = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    prefix_sums = np.vstack([np.zeros(64), np.cumsum(bits, axis=0)])
    for sizes in ([1, 13, 255], [9, 601]):
        chunks = list(window_simhashes(features, sizes))
        for size in sizes:
            expected = np.packbits(
                2 * (prefix_sums[size:] - prefix_sums[:-size]) > size
            ).view(np.uint64)
            assert np.array_equal(
                np.concatenate(
                    [hashes for window_size, _, hashes in chunks if window_size == size]
                ),
                expected,
            )


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=60, dtype=np.uint64)
    bit_flips = rng.random((6000, 64)) < rng.random((6000, 1)) / 4
    probes = np.tile(fingerprints, 100) ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).within_radius(probes))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("block_bytes", [2**18, 6000])
def test_finds_items_of_varying_length_at_correct_offsets(spark, block_bytes):
    generator = TextGenerator()
    items = [generator.text(n_words) for n_words in [*range(5, 70), 400]]
    texts = [
        f"{generator.text(i)} {item} {generator.text(i % 3 * 40)}"
        for i, item in enumerate(items)
    ]
    texts += [
        f"{generator.text(60_000)}\n" + items[20].replace("ka", "KA").replace(" ", ", ")
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generator.text(5000),
        items[50][:120],
        items[50][120:],
        " ".join(reversed(items[40].split())),
    ]
    benchmark = table(
        spark, [*enumerate(items + EDGE_CASE_TEXTS), (0, items[0])], ITEM_SCHEMA
    )
    leaks = find_leaks(
        documents(spark, texts + clean_texts),
        add_conflicting_columns(benchmark, "block"),
        block_bytes=block_bytes,
    )
    expected = [(i, i, i, len(item.split()), 1.0) for i, item in enumerate(items)]
    assert collect_sorted_tuples(leaks) == [
        *expected,
        (len(items), 20, 60_000, 25, 1.0),
    ]


def test_finds_most_single_word_substitutions_with_exact_similarity(spark):
    generator = TextGenerator(1)
    items = [generator.text(60).split() for _ in range(100)]
    texts = [
        " ".join(
            [
                generator.text(20),
                *words[:30],
                "changed",
                *words[31:],
                generator.text(20),
            ]
        )
        for words in items
    ]
    leaks = collect_sorted_tuples(
        find_leaks(
            documents(spark, texts),
            table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
        )
    )
    assert len(leaks) >= 90
    assert leaks == [(row[0], row[0], 20, 60, pytest.approx(51 / 61)) for row in leaks]


def test_finds_long_excerpts_and_ignores_short_excerpts_and_shared_instructions(spark):
    generator = TextGenerator(2)
    words = generator.text(50).split()
    instruction = generator.text(30)
    items = [
        " ".join(words),
        f"{instruction} {generator.text(20)}",
        f"Task: {instruction} {generator.text(25)}",
    ]
    starts = range(len(words) - 15)
    # A 12-word quote would share 8 of 10 shingles with an excerpt, which meets the similarity threshold.
    quotes = [
        " ".join(words[start : start + size]) for size in (16, 11) for start in starts
    ]
    texts = [f"it says {quote} and more" for quote in (*quotes, instruction, items[1])]
    benchmark = table(spark, enumerate([*items, *EDGE_CASE_TEXTS]), ITEM_SCHEMA)
    leaks = find_leaks(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), benchmark, excerpt_words=13
    )
    assert collect_sorted_tuples(leaks, "doc_id", "item_id", "n_words") == [
        *((start, 0, 13) for start in starts),
        (len(texts) - 1, 1, 50),
    ]


def test_matching_is_case_insensitive_for_unicode_text(spark):
    items = [
        "où est né le célèbre élève",
        "wie groß ist die straße dort",
        "ποιος είναι ο δρόμος προς εμάς",
    ]
    docs = documents(spark, [f"İlk ﬁnal {item.upper()} end" for item in items])
    leaks = find_leaks(
        docs, table(spark, enumerate(map(str.title, items)), ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(leaks) == [(i, i, 2, 6, 1.0) for i in range(3)]


def test_finds_leak_next_to_invalid_utf8(spark):
    # The corrupted text is synthetic.
    docs = spark.sql(
        "SELECT 1L AS doc_id, concat(string(X'FFC3'), ' A B C D E F') AS text"
    )
    assert collect_sorted_tuples(
        find_leaks(docs, table(spark, [(2, "a b c d e f")], ITEM_SCHEMA))
    ) == [(1, 2, 1, 6, 1.0)]


def test_finds_short_items_with_suffix_replaced_up_to_similarity_threshold(spark):
    generator = TextGenerator(4)
    items = [generator.text(n_words).split() for n_words in [*range(15, 60)] * 5]
    texts = []
    for words in items:
        n_replaced = (len(words) - 4) // 9
        texts.append(
            " ".join([generator.text(20), *words[:-n_replaced], generator.text(20)])
        )
    leaks = find_leaks(
        documents(spark, texts),
        table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
    )
    assert collect_sorted_tuples(leaks, "doc_id", "item_id") == [
        (i, i) for i in range(len(items))
    ]


@pytest.mark.parametrize("min_similarity", [0.45, 0.79])
def test_leaks_match_brute_force_window_comparison(spark, min_similarity):
    rng = TextGenerator(5).random
    items = [rng.choices("abc", k=rng.randint(4, 14)) for _ in range(15)]
    texts = [rng.choices("abcd", k=rng.randint(1, 70)) for _ in range(60)] + [
        ["a"] * 40
    ]

    def count_shingles(words):
        return Counter(zip(words, words[1:], words[2:]))

    item_frequency = Counter(
        shingle for item in set(map(tuple, items)) for shingle in count_shingles(item)
    )

    def total_weight(counts):
        return sum(
            count / (1 + log(item_frequency[shingle] or 1))
            for shingle, count in counts.items()
        )

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            shingles, size = count_shingles(item), min(len(item), len(text))
            windows = (
                count_shingles(text[start : start + size])
                for start in range(len(text) - size + 1)
            )
            scores = [
                round(
                    total_weight(shingles & window) / total_weight(shingles | window),
                    10,
                )
                for window in windows
            ]
            if (best_score := max(scores)) >= min_similarity:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        scores.index(best_score),
                        size,
                        pytest.approx(best_score),
                    )
                )
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    leaks = find_leaks(
        documents(spark, map(" ".join, texts)), benchmark, 3, min_similarity
    )
    assert expected and collect_sorted_tuples(leaks) == expected


def test_recall_is_at_least_99_percent_for_edited_copies_meeting_threshold(spark):
    generator = TextGenerator(6)
    items = [generator.text(generator.random.randint(15, 150)) for _ in range(600)]
    copies = [generator.edited(item, item.count(" ") // 50 or 1) for item in items]
    texts = [f"{generator.text(4)} {copy} {generator.text(4)}" for copy in copies]

    def max_window_similarity(item, text):
        item_grams, doc_grams = (
            [*zip(*(value.split()[i:] for i in range(5)))] for value in (item, text)
        )
        windows = (
            Counter(doc_grams[i : i + len(item_grams)])
            for i in range(len(doc_grams) - len(item_grams) + 1)
        )
        return max(
            (Counter(item_grams) & window).total()
            / (Counter(item_grams) | window).total()
            for window in windows
        )

    expected = {
        (i, i)
        for i, pair in enumerate(zip(items, texts))
        if max_window_similarity(*pair) >= 0.8
    }
    leaks = find_leaks(
        documents(spark, texts), table(spark, enumerate(items), ITEM_SCHEMA)
    )
    pairs = set(collect_sorted_tuples(leaks, "doc_id", "item_id"))
    assert pairs <= expected and len(pairs) >= 0.99 * len(expected) > 400


def test_scans_documents_once_for_many_blocks_and_reports_short_items(
    spark, monkeypatch, caplog
):
    generator = TextGenerator(7)
    scans = []
    original_map_texts = decontamination.map_texts
    monkeypatch.setattr(
        decontamination,
        "map_texts",
        lambda *args: scans.append(args[0]) or original_map_texts(*args),
    )
    monkeypatch.setattr(decontamination, "_PASSAGE_BYTES_PER_TASK", 3000)
    items = [generator.text(30) for _ in range(40)]
    benchmark = table(spark, enumerate([*items, "yes or no", None]), ITEM_SCHEMA)
    leaks = find_leaks(
        documents(spark, [*items, "yes or no"]), benchmark, block_bytes=1000
    )
    assert collect_sorted_tuples(leaks, "doc_id", "item_id") == [
        (i, i) for i in range(40)
    ]
    assert sum("doc_id" in scanned_df.columns for scanned_df in scans) == 1
    assert (
        collect_sorted_tuples(unsearched_items(benchmark)) == [(40, 3), (41, 0)]
        and "2 benchmark items" in caplog.text
    )


def test_downweights_instructions_shared_by_all_items(spark):
    generator = TextGenerator(2)
    instructions = generator.text(104)
    benchmark = table(
        spark,
        [(i, f"{instructions} q{i} {generator.text(7)}") for i in range(20)],
        ITEM_SCHEMA,
    )
    docs = documents(spark, [f"{instructions} other {generator.text(30)}"])
    shared_weight = 100 / (1 + log(20))
    similarities = collect_sorted_tuples(
        find_leaks(docs, benchmark, min_similarity=0.5), "similarity"
    )
    assert similarities == [(pytest.approx(shared_weight / (shared_weight + 16)),)] * 20
    assert find_leaks(docs, benchmark).collect() == []


def test_drop_contaminated_preserves_clean_rows(spark):
    item = TextGenerator(3).text(30)
    clean_rows = [(1, "clean"), (1, "clean"), (2, None), (None, "")]
    docs, expected = (
        add_conflicting_columns(table(spark, rows), "item_id")
        for rows in ([*clean_rows, (1, item), (None, item)], clean_rows)
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs, table(spark, [(None, item)], ITEM_SCHEMA))
    ) == collect_sorted_tuples(expected)


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, ["a b c d e f"]), table(spark, [], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, []), table(spark, [(1, "a b c d e f")], ITEM_SCHEMA)
        ).collect()
        == []
    )
