"""Toxicity scoring with a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams", ACL 2012.

1. Compute each hashed n-gram's document frequency in the toxic and clean classes over all labelled texts.
2. Select the n-grams whose frequencies differ significantly, and compute their log-count ratios.
3. Fit a logistic regression with balanced class weights on the features scaled by those ratios.
   The fit corrects for the double counting of overlapping n-grams. Regularization shrinks all weights
   towards a small common prior, so the model falls back to naive Bayes where labelled data is sparse.

Scoring is a single pass over the texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray, tally
from leadmill.llm.counting import compute_histogram
from leadmill.llm.hashing import PUNCTUATION_TABLE
from leadmill.llm.tasks import (
    Batches,
    frugal,
    sample_by_min_hash,
    map_texts,
    make_text_udf,
)
from leadmill.parallel import repartition_if_small
from leadmill.scratch import materialize, scratch_scope

NGRAM_SIZES = range(3, 9)
DEFAULT_THRESHOLD = 0.7

_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Length normalization treats shorter texts as having this many characters.
_SHORT_TEXT_LENGTH = 1000
# Per-weight prior and a cap on the sum of priors. N-grams overlap, so more of them must not inflate the evidence.
_PRIOR_WEIGHT, _PRIOR_TOTAL = 0.05, 200


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hash ``buckets``, their weights (log-count ratios included) and the intercept.

    There are 2**22 buckets, so a model never exceeds 64 MB.
    """

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def terms(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the feature indices present in each text and their weighted values.

        A feature value is the square root of the length-normalized n-gram frequency, so an isolated
        suspicious word contributes less in a long text than in a short one.
        """
        code_points = _normalize_code_points(texts)
        matched_keys = []
        # Use 32-bit keys where they fit, since they sort twice as fast.
        key_dtype = np.min_scalar_type((max(len(texts), 1) << _BUCKET_BITS) - 1)
        base_keys = np.arange(len(texts), dtype=key_dtype) << _BUCKET_BITS
        row_keys = np.repeat(base_keys, code_points.lengths)
        for buckets, is_valid in _hash_ngrams(code_points):
            positions = np.flatnonzero(self._in_use.take(buckets) & is_valid)
            matched_keys.append(row_keys.take(positions) | buckets.take(positions))
        keys, counts = tally(np.concatenate(matched_keys))
        features = self._feature_numbers.take(keys & 2**_BUCKET_BITS - 1)
        by_text = RaggedArray(
            features, np.append(np.searchsorted(keys, base_keys), len(keys))
        )
        frequencies = counts / np.repeat(
            np.maximum(code_points.lengths / _SHORT_TEXT_LENGTH, 1), by_text.lengths
        )
        return by_text, np.sqrt(frequencies) * self.weights.take(features)

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, values = self.terms(texts)
        return _sigmoid(features.holding(values).sums() + self.intercept)

    @cached_property
    def _in_use(self) -> np.ndarray:
        mask = np.zeros(2**_BUCKET_BITS, bool)
        mask[self.buckets] = True
        return mask

    @cached_property
    def _feature_numbers(self) -> np.ndarray:
        indices = np.zeros(2**_BUCKET_BITS, np.int32)
        indices[self.buckets] = np.arange(len(self.buckets))
        return indices


def train_toxicity(
    labelled: DataFrame,
    max_fit_rows: int = 10_000,
    max_fit_entries: int = 2**22,
    min_evidence: float = 10.0,
    penalty: float = 30.0,
) -> ToxicityModel:
    """Train a model on the columns ``text`` and ``label`` (1 for toxic, 0 for clean).

    Counts and ratios are computed over all labelled rows, and every n-gram with a G statistic of at
    least ``min_evidence`` is selected. Only the regression is fitted on a hash-based sample, limited
    to ``max_fit_rows`` untruncated rows and ``max_fit_entries`` feature values in total.

    Rows with any other label, including null, are ignored. A null text is treated as empty. Rows are
    deduplicated on text and label. With no labelled rows, the model scores every text 0.5.
    """
    spark = labelled.sparkSession
    valid_df = labelled.selectExpr(
        "make_valid_utf8(coalesce(text, '')) AS text", "int(label) AS label"
    )
    valid_df = valid_df.filter("label IN (0, 1)")
    with scratch_scope(spark), frugal(spark):
        examples = materialize(
            valid_df.distinct().withColumn("draw", F.xxhash64("text", "label")),
            "examples",
        )
        n_total, n_toxic = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        counts = (
            _select_informative_buckets(
                examples, n_toxic, n_total - n_toxic, min_evidence
            )
            .toArrow()
            .sort_by("bucket")
        )
        toxic_rates = (counts["toxic"].to_numpy() + 1) / (n_toxic + 2)
        clean_rates = (counts["clean"].to_numpy() + 1) / (n_total - n_toxic + 2)
        naive_bayes = ToxicityModel(
            counts["bucket"].to_numpy(), np.log(toxic_rates / clean_rates)
        )
        sample = _build_scaled_features(
            sample_by_min_hash(examples, max_fit_rows), naive_bayes, max_fit_entries
        )
    weights = _fit_logistic(sample, len(naive_bayes.buckets), penalty)
    return ToxicityModel(
        naive_bayes.buckets, naive_bayes.weights * weights[:-1], float(weights[-1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add ``output_col`` with the probability, from 0 to 1, that ``text`` is toxic.

    All rows are kept, including duplicates, and an existing ``output_col`` is replaced. Null and empty
    texts are scored by the intercept alone. An empty input returns no rows. Invalid UTF-8 bytes are
    read as U+FFFD. Long texts are not truncated and need about 100 times their size in memory.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model_bc.value.scores(texts)),
        "double",
    )
    return repartition_if_small(docs).withColumn(
        output_col, score_udf(F.make_valid_utf8("text"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")


def _normalize_code_points(texts: pa.Array) -> RaggedArray:
    """Return lowercased code points, with punctuation replaced by spaces and one space of padding at each end."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise("", lowercased, "", " ")
    normalized = (
        RaggedArray.from_binary(padded).values.tobytes().translate(PUNCTUATION_TABLE)
    )
    code_points = np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4")
    return RaggedArray.of(code_points, pc.utf8_length(padded).to_numpy())


def _hash_ngrams(code_points: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the hash bucket at each position and whether the n-gram ends within its text."""
    chars = code_points.values
    hashes = np.ones(len(chars), np.uint32)
    is_valid = np.ones(len(chars), bool)
    for size in range(1, NGRAM_SIZES.stop):
        next_chars = chars[size - 1 :]
        hashes = hashes[: len(next_chars)]
        hashes = (hashes ^ (hashes >> 15) ^ next_chars) * _HASH_MULTIPLIER
        if size > 1:
            is_valid[np.maximum(code_points.ends - size + 1, code_points.starts)] = (
                False
            )
        if size in NGRAM_SIZES:
            yield hashes >> (32 - _BUCKET_BITS), is_valid[: len(hashes)]


def _select_informative_buckets(
    examples: DataFrame, n_toxic: int, n_clean: int, min_evidence: float
) -> DataFrame:
    """Return the buckets whose G statistic is at least ``min_evidence``, with per-class document counts."""

    def compute_bins(batch: pa.RecordBatch) -> np.ndarray:
        code_points = _normalize_code_points(batch["text"])
        row_keys = code_points.owners().astype(np.uint32) << _BUCKET_BITS
        keys = [
            (row_keys[: len(buckets)] | buckets)[is_valid]
            for buckets, is_valid in _hash_ngrams(code_points)
        ]
        unique_keys, _ = tally(np.concatenate(keys))
        return (
            2 * (unique_keys % 2**_BUCKET_BITS)
            + batch["label"].to_numpy()[unique_keys >> _BUCKET_BITS]
        )

    def apply_g_test(first_bin: int, counts: np.ndarray, _: int) -> pa.RecordBatch:
        nonempty = np.flatnonzero(counts[0::2] + counts[1::2])
        clean_counts = counts[0::2][nonempty]
        toxic_counts = counts[1::2][nonempty]
        per_class_loglik = _log_likelihood(toxic_counts, n_toxic) + _log_likelihood(
            clean_counts, n_clean
        )
        g_statistic = 2 * (
            per_class_loglik
            - _log_likelihood(toxic_counts + clean_counts, n_toxic + n_clean)
        )
        columns = {
            "bucket": first_bin // 2 + nonempty,
            "toxic": toxic_counts,
            "clean": clean_counts,
        }
        return pa.record_batch(columns).filter(g_statistic >= min_evidence)

    schema = "bucket bigint, toxic bigint, clean bigint"
    return compute_histogram(
        examples, compute_bins, 2 ** (_BUCKET_BITS + 1), apply_g_test, schema
    )


def _log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the maximum-likelihood rate."""
    return sum(
        count * np.log(np.maximum(count, 1) / max(trials, 1))
        for count in (successes, trials - successes)
    )


def _build_scaled_features(
    sample: DataFrame, naive_bayes: ToxicityModel, max_entries: int
) -> pa.Table:
    """Featurize ``sample`` and collect up to ``max_entries`` feature values in total.

    Rows are taken in ascending ``draw`` order, alternating between the classes.
    """

    def featurize(batches: Batches) -> Batches:
        for batch in batches:
            features, values = naive_bayes.terms(batch["text"])
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    "features": features.holding(
                        features.values.astype(np.int32)
                    ).to_lists(),
                    "scaled": features.holding(values.astype(np.float32)).to_lists(),
                }
            )

    schema = "draw bigint, label int, features array<int>, scaled array<float>"
    features_df = materialize(map_texts(sample, featurize, schema), "features")
    row_sizes = (
        features_df.selectExpr("draw", "label", "size(features)")
        .toArrow()
        .sort_by("draw")
    )
    hashes, labels, feature_counts = (column.to_numpy() for column in row_sizes.columns)
    interleaved = np.argsort(
        np.where(labels, np.cumsum(labels), np.cumsum(1 - labels)), kind="stable"
    )
    selected = interleaved[np.cumsum(feature_counts[interleaved]) <= max_entries]
    cutoff_by_label = dict(zip(labels[selected].tolist(), hashes[selected].tolist()))
    cutoff = F.when(F.col("label") == 1, F.lit(cutoff_by_label.get(1))).otherwise(
        F.lit(cutoff_by_label.get(0))
    )
    return features_df.filter(F.col("draw") <= cutoff).toArrow().sort_by("draw")


def _fit_logistic(sample: pa.Table, n_features: int, penalty: float) -> np.ndarray:
    """Fit an L2-regularized logistic regression with truncated Newton steps. The last weight is the intercept."""
    labels = sample["label"].to_numpy()
    n_samples = len(sample)
    rows = np.concatenate(
        [pc.list_parent_indices(sample["features"]).to_numpy(), np.arange(n_samples)]
    )
    columns = np.concatenate(
        [pc.list_flatten(sample["features"]).to_numpy(), np.full(n_samples, n_features)]
    )
    values = np.concatenate(
        [pc.list_flatten(sample["scaled"]).to_numpy(), np.ones(n_samples)]
    )
    l2_penalty = np.append(np.full(n_features, penalty), 0.01)
    prior = np.append(
        np.full(n_features, min(_PRIOR_WEIGHT, _PRIOR_TOTAL / max(n_features, 1))), 0
    )
    class_sizes = np.bincount(labels, minlength=2)
    sample_weights = class_sizes.max() / class_sizes[labels]

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], n_samples)

    def rmatvec(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * row_values[rows], n_features + 1)

    def compute_loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * matvec(weights))
        return sample_weights @ log_losses + l2_penalty @ (weights - prior) ** 2 / 2

    def solve_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        step = np.zeros(n_features + 1)
        residual = gradient
        direction = gradient
        for _ in range(30):
            hessian_product = (
                rmatvec(curvature * matvec(direction)) + l2_penalty * direction
            )
            prev_sq_norm = residual @ residual
            step_size = prev_sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            if residual @ residual < 0.01 * (gradient @ gradient):
                break
            direction = residual + (residual @ residual) / prev_sq_norm * direction
        return step

    weights = prior.copy()
    for _ in range(30):
        probs = _sigmoid(matvec(weights))
        gradient = rmatvec(sample_weights * (probs - labels)) + l2_penalty * (
            weights - prior
        )
        if np.abs(gradient).max() < 0.01:
            break
        step, current_loss = solve_newton_step(
            gradient, sample_weights * probs * (1 - probs)
        ), compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
