from collections import Counter, defaultdict
from functools import cache
from math import log, log10

import pytest

from leadmill.llm.suffix_tree import score_texts, train_suffix_tree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
    words_of,
)

START, END = "<start of text>", "<end of text>"
PHRASES = [
    "red apple pie crust",
    "green apple tree bark",
    "old green apple pie tin",
    "Salt and pepper",
]


class ReferenceSuffixTree:
    """Pure-Python reference model that predicts each token from its longest retained context."""

    def __init__(self, train_texts, depth=3, min_count=4, min_share=0.0):
        sequences = [(START, *words_of(text), END) for text in train_texts]
        self.counts = Counter(
            tokens[i : i + n]
            for tokens in sequences
            for n in range(1, depth + 2)
            for i in range(len(tokens) - n + 1)
        )
        self.words = {
            ngram[0]: n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        }
        self.depth, self.nodes = depth, defaultdict(dict)
        self.total = sum(self.words.values()) + len(self.words) + 1
        count_threshold = max(min_count, min_share * sum(self.words.values()))
        frequent_ngrams = [
            ngram
            for ngram, n in self.counts.items()
            if len(ngram) > 1 and n >= count_threshold
        ]
        for ngram in sorted(frequent_ngrams, key=len):
            n, context_count, parent_prob = (
                self.counts[ngram],
                self.counts[ngram[:-1]],
                self.rate(ngram[1:-1], ngram[-1]),
            )
            complement_term = (
                (context_count - n) * log((1 - n / context_count) / (1 - parent_prob))
                if n < context_count
                else 0
            )
            if n * log(n / context_count / parent_prob) + complement_term >= 10:
                self.nodes[ngram[:-1]][ngram[-1]] = (n + 8 * parent_prob) / (
                    context_count + 8
                )

    def rate(self, context, word):
        if not context:
            return (self.words.get(word, 0) + 1) / self.total
        explicit_probs = self.nodes.get(context, {})
        backoff_weight = (1 - sum(explicit_probs.values())) / (
            1 - sum(self.rate(context[1:], other) for other in explicit_probs)
        )
        return explicit_probs.get(word) or backoff_weight * self.rate(context[1:], word)

    def scores(self, text):
        tokens = (START, *words_of(text), END)
        steps = [
            (tokens[max(i - self.depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]
        base_score = sum(log10(self.rate((), word)) for _, word in steps)
        return (
            len(steps),
            sum(word in self.words for _, word in steps),
            base_score,
            sum(log10(self.rate(*step)) for step in steps),
        )


@cache
def texts():
    generator = TextGenerator()
    return [
        " ".join(
            f"{generator.text(3)} {generator.random.choice(PHRASES)}" for _ in range(4)
        )
        for _ in range(260)
    ]


@pytest.fixture(scope="module")
def tree(spark):
    return train_suffix_tree(
        documents(spark, [*texts()[:200], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
        min_share=0.001,
    )


@pytest.mark.parametrize("broadcast_entries", [0, 40, 10**6])
def test_scores_match_reference_model_for_any_broadcast_size(
    spark, tree, broadcast_entries
):
    reference = ReferenceSuffixTree(
        [*texts()[:200], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], min_share=0.001
    )
    assert {*map(len, reference.nodes)} == {1, 2, 3}
    eval_texts = [
        *texts()[180:],
        *EDGE_CASE_TEXTS,
        "never seen words",
        " ".join(texts()),
    ]
    actual = collect_sorted_tuples(
        score_texts(documents(spark, eval_texts), tree, broadcast_entries)
    )
    assert actual == [
        pytest.approx((doc_id, *reference.scores(text)), rel=1e-9)
        for doc_id, text in enumerate(eval_texts)
    ]
    assert (tree.train_tokens, tree.vocabulary) == (
        sum(reference.words.values()),
        len(reference.words),
    )


def test_learns_phrase_at_min_count_in_large_corpus(spark):
    filler_df = spark.range(1800, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('a ', 10000) AS text"
    )
    tree = train_suffix_tree(
        filler_df.union(documents(spark, ["salt pepper"] * 4 + ["oil vinegar"] * 3))
    )
    assert tree.train_tokens > 18_000_000
    total = tree.train_tokens + tree.vocabulary + 1
    scores_df = score_texts(
        documents(spark, ["x salt pepper x", "x oil vinegar x"]), tree
    )
    gains = [
        score - base_score
        for _, base_score, score in collect_sorted_tuples(
            scores_df, "doc_id", "base_score", "score"
        )
    ]
    bigram_prob = (4 + 8 * 5 / total) / (4 + 8)
    parent_prob = 5 / total
    assert gains[0] - gains[1] == pytest.approx(
        log10(bigram_prob / parent_prob * 8 / (4 + 8))
    )


def test_scores_are_unaffected_by_filter_collisions_and_small_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr("leadmill.llm.suffix_tree._HELD_GRAMS", 50)
    monkeypatch.setattr("leadmill.llm.suffix_tree._MOST_CELLS", 2**10)
    docs = documents(spark, texts())
    reference = ReferenceSuffixTree(texts())
    actual = collect_sorted_tuples(
        score_texts(docs, train_suffix_tree(docs), broadcast_entries=40)
    )
    assert actual == [
        pytest.approx((doc_id, *reference.scores(text)), rel=1e-9)
        for doc_id, text in enumerate(texts())
    ]


def test_probabilities_sum_to_one_for_every_context():
    reference = ReferenceSuffixTree(texts()[:100])
    for context in list(reference.nodes):
        assert sum(
            reference.rate(context, word) for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_in_original_word_order(spark, tree):
    held_out_text = " ".join(texts()[200:])
    scores_df = score_texts(
        documents(spark, [held_out_text, " ".join(reversed(held_out_text.split()))]),
        tree,
    )
    (_, base_score, score), (_, reversed_base_score, reversed_score) = (
        collect_sorted_tuples(scores_df, "doc_id", "base_score", "score")
    )
    assert (
        reversed_score < base_score == pytest.approx(reversed_base_score)
        and base_score < score
    )


def test_scores_duplicate_rows_and_null_ids(spark, tree):
    docs = add_conflicting_columns(
        table(spark, [(1, "one"), (1, "one"), (None, "one")]), "gram", "score"
    )
    actual = collect_sorted_tuples(score_texts(docs, tree, broadcast_entries=0))
    assert [row[0] for row in actual] == [1, 1, None] and len(
        {row[1:3] for row in actual}
    ) == 1


def test_handles_empty_training_and_scoring_input(spark):
    tree = train_suffix_tree(documents(spark, []))
    assert collect_sorted_tuples(score_texts(documents(spark, ["a b"]), tree)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(documents(spark, []), tree).collect() == []
