from collections import Counter
from math import exp, log, sqrt
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from leadmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
)

# These insults are synthetic test data.
INSULTS = ["blockhead", "numbskull", "fjärtnäsa"]
LABELLED_SCHEMA = "text string, label int"


def examples(count: int, generator: TextGenerator) -> list[tuple[str, int]]:
    rows = []
    for i in range(count):
        words = generator.text(generator.random.randint(20, 300)).split()
        is_toxic = i % 5 == 0
        for _ in range(is_toxic * (2 + len(words) // 60)):
            words.insert(
                generator.random.randrange(len(words)), generator.random.choice(INSULTS)
            )
        rows.append((" ".join(words), int(is_toxic)))
    return rows


LABELLED_ROWS = examples(600, TextGenerator())


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, 0),
        ("", 1),
        ("blockhead", None),
        ("blockhead", 7),
        *[LABELLED_ROWS[1]] * 300,
    ]
    return train_toxicity(
        add_conflicting_columns(
            table(spark, LABELLED_ROWS[:400] + edge_case_rows, LABELLED_SCHEMA), "draw"
        )
    )


def test_classifies_held_out_texts(spark, model):
    scored_rows = score_toxicity(
        table(spark, LABELLED_ROWS[400:], LABELLED_SCHEMA), model
    ).collect()
    assert [int(row.toxicity >= 0.7) for row in scored_rows] == [
        row.label for row in scored_rows
    ]


def test_detects_insults_regardless_of_case_and_punctuation(model):
    assert model.scores(pa.array(["ka lo, FJÄRTNÄSA! (Numbskull) mi"]))[0] > 0.7


def test_long_text_is_flagged_for_toxic_suffix_but_not_single_insult(model):
    clean_text = TextGenerator().text(30_000)
    scores = model.scores(
        pa.array(
            [
                clean_text,
                clean_text + " blockhead",
                clean_text + " blockhead numbskull" * 300,
            ]
        )
    )
    assert scores[0] < scores[1] < 0.3 < 0.7 < scores[2]


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [*EDGE_CASE_TEXTS, "ka block", "head lo", LABELLED_ROWS[0][0]]
    individual_scores = [
        model.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.scores(pa.array(texts)).tolist() == individual_scores
    assert individual_scores[0] == individual_scores[1] and all(
        0 <= score <= 1 for score in individual_scores
    )


def test_ngram_counts_include_rows_outside_fit_sample(spark):
    sampled_model, full_model = (
        train_toxicity(
            table(spark, LABELLED_ROWS[:200], LABELLED_SCHEMA), max_fit_rows=limit
        )
        for limit in (60, 200)
    )
    assert np.array_equal(
        sampled_model.buckets, full_model.buckets
    ) and not np.allclose(sampled_model.weights, full_model.weights)


def test_discriminative_ngrams_are_weighted_by_log_count_ratio(spark):
    rng = Random(1)
    toxic_text, clean_text = (
        "".join(rng.choices(ascii_lowercase, k=500)) for _ in range(2)
    )
    rows = [
        (f"{text}{i}", label)
        for label, text in enumerate([clean_text, toxic_text])
        for i in range(8)
    ]

    def count_ngrams(text):
        return Counter(
            f" {text} "[start : start + n]
            for n in range(3, 9)
            for start in range(len(text) + 3 - n)
        )

    clean_counts, toxic_counts = Counter(), Counter()
    for text, label in rows:
        (toxic_counts if label else clean_counts).update(count_ngrams(text).keys())
    discriminative_ngrams = (
        ngram
        for ngram in clean_counts + toxic_counts
        if abs(toxic_counts[ngram] - clean_counts[ngram]) >= 7
    )
    log_ratios = {
        ngram: log((toxic_counts[ngram] + 1) / (clean_counts[ngram] + 1))
        for ngram in discriminative_ngrams
    }
    # With no rows to fit on, every feature keeps its prior weight.
    model = train_toxicity(table(spark, rows, LABELLED_SCHEMA), max_fit_entries=0)
    assert (
        len(model.buckets) == pytest.approx(len(log_ratios), abs=15)
        and len(log_ratios) > 5000
    )
    text = toxic_text[:12] * 2 + clean_text[40:50]
    prior_weight = 200 / len(model.buckets)
    margin = sum(
        prior_weight * log_ratios.get(ngram, 0) * sqrt(count)
        for ngram, count in count_ngrams(text).items()
    )
    assert model.scores(pa.array([text]))[0] == pytest.approx(1 / (1 + exp(-margin)))


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_toxicity(table(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        score_toxicity(documents(spark, [None, "ka"]), model), "toxicity"
    ) == [(0.5,), (0.5,)]
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_training_on_only_clean_labels_gives_low_scores(spark):
    model = train_toxicity(
        table(spark, [(text, 0) for text, _ in LABELLED_ROWS[:20]], LABELLED_SCHEMA)
    )
    assert model.scores(pa.array(["blockhead"]))[0] < 0.1


def test_drop_toxic_leaves_other_rows_unchanged(spark, model):
    rows = [
        (1, LABELLED_ROWS[0][0]),
        (2, LABELLED_ROWS[1][0]),
        (2, LABELLED_ROWS[1][0]),
        (None, None),
    ]
    docs = add_conflicting_columns(table(spark, rows), "toxicity")
    assert (
        collect_sorted_tuples(drop_toxic(docs, model))
        == collect_sorted_tuples(docs)[1:]
    )
