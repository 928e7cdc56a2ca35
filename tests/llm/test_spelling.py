from collections import Counter
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest

from leadmill.llm import spelling
from leadmill.llm.kd_tree import KdTree, letter_count_vectors
from leadmill.llm.spelling import group_spellings, extract_words, find_one_edit_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
)


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_spelling_groups(occurrences):
    counts = {
        word: n
        for word, n in sorted(Counter(occurrences).items())
        if len(word) >= 5 and n >= 3
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: max(candidates, key=counts.get)
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


def create_occurrences_df(spark, words):
    return table(spark, [(word,) for word in words], "word string")


@pytest.mark.parametrize("cell_words", [12, spelling.WORDS_PER_CELL])
def test_spelling_groups_match_brute_force(spark, cell_words):
    rng = Random(1)
    # The letters a and á share a letter class, and a letter may occur more than four times in a word.
    alphabets = ("ab", "aábé", "stop")
    words = [
        "".join(rng.choices(letters, k=rng.randint(4, 8)))
        for letters in alphabets * 350
    ]
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 3, 3, 6, 12, 24]))
    ]
    expected = reference_spelling_groups(occurrences)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert (
        collect_sorted_tuples(
            group_spellings(
                create_occurrences_df(spark, occurrences), cell_words=cell_words
            )
        )
        == expected
    )


def test_grouping_breaks_ties_resolves_chains_and_applies_min_ratio(spark):
    counts = Counter(
        xolor=3, color=6, dolor=6, colour=12, colours=24, colouré=47, olcor=3, colr=99
    )
    result_df = group_spellings(
        create_occurrences_df(spark, [*counts.elements(), None, None, None])
    )
    assert result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert collect_sorted_tuples(result_df) == [
        ("color", "colour", "colouré", 6, 3, 12),
        ("colour", "colouré", "colouré", 12, 3, 47),
        ("colours", None, "colours", 24, 2, None),
        ("colouré", None, "colouré", 47, 2, None),
        ("dolor", None, "dolor", 6, 2, None),
        ("olcor", None, "olcor", 3, 0, None),
        ("xolor", "color", "colouré", 3, 2, 6),
    ]


def test_skewed_anagram_cells_are_salted_without_losing_pairs(spark, monkeypatch):
    captured_dfs = []
    original_map_groups = spelling.map_groups
    monkeypatch.setattr(
        spelling,
        "map_groups",
        lambda *args, **kwargs: captured_dfs.append(args[0])
        or original_map_groups(*args, **kwargs),
    )
    words = [
        *map("".join, permutations("listen")),
        *map("".join, permutations("liste")),
        "listed",
        "glisten",
    ]
    pairs_df = find_one_edit_pairs(
        create_occurrences_df(spark, words).selectExpr("word", "1 AS n"), cell_words=40
    )
    assert sorted(map(sorted, collect_sorted_tuples(pairs_df, "word", "other"))) == [
        [a, b] for a, b in combinations(sorted(words), 2) if is_one_edit_apart(a, b)
    ]
    assert (
        max(
            size
            for _, size in captured_dfs[0]
            .filter("role = 0")
            .groupBy("cell")
            .count()
            .collect()
        )
        < 120
    )


@pytest.mark.parametrize("tight", [True, False])
def test_range_search_finds_leaves_of_all_vectors_in_range(tight):
    letters = np.random.default_rng(0).integers(ord("a"), ord("m"), (600, 4))
    counts = np.array([np.bincount(word, minlength=128) for word in letters])
    points = letter_count_vectors(letters)
    tree = KdTree.build(points, tight=tight)
    leaves = tree.leaves_of(points)
    query_indices, neighbour_indices = np.nonzero(
        np.abs(counts[:, None] - counts).sum(axis=2) <= 2
    )
    actual = set(zip(*tree.search(points, 1, 1)))
    expected = set(zip(query_indices, leaves[neighbour_indices]))
    assert actual == expected if tight else actual >= expected


def test_extract_words_splits_on_non_letters(spark):
    docs = table(spark, [(None, "ÉCOLE d'été_x2×y"), (7, "Straße"), (7, "Straße")])
    assert collect_sorted_tuples(
        extract_words(add_conflicting_columns(docs, "word"))
    ) == [
        (7, "straße"),
        (7, "straße"),
        (None, "d"),
        (None, "x"),
        (None, "École"),
        (None, "×y"),
        (None, "été"),
    ]
    # Synthetic text with deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert collect_sorted_tuples(extract_words(malformed_df), "word") == [
        ("a",),
        ("b",),
    ]


def test_handles_edge_case_texts_and_very_long_words(spark):
    long_word = "".join(Random(2).choices("abcdefgh", k=200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_word} {long_word} a b",
        long_word[:-1],
        long_word[::-1],
    ]
    occurrences_df = add_conflicting_columns(
        extract_words(documents(spark, texts)), "n", "form", "root"
    )
    rows_by_word = {
        row.word: row
        for row in group_spellings(occurrences_df, min_length=0, min_count=1).collect()
    }
    assert (
        rows_by_word[long_word[:-1]].form,
        rows_by_word[long_word[::-1]].n_near,
    ) == (long_word, 0)
    assert (
        rows_by_word["one"].n,
        rows_by_word["a"].n_near,
        rows_by_word["école"].n_near,
    ) == (2, 1, 1)


def test_handles_empty_input_and_rejects_min_ratio_that_allows_cycles(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(create_occurrences_df(spark, []), min_ratio=1)
