"""Language-model scoring with a word-level probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The Power of Amnesia", Machine Learning 1996. The root is a unigram
model with add-one smoothing. A context is retained if the conditional probability of some next word
diverges from the prediction of its parent (the context without its oldest word). Such words get
their own probability, smoothed towards the parent's; all other words share the remaining mass in
the parent's proportions. Each token is scored using the longest retained suffix of the preceding words.

The tree is stored as an n-gram table. Each entry holds a log-probability delta relative to the
shorter context, so the deltas sum to the log probability under the longest context, and a text's
score is a sum over its n-grams. Frequent n-grams are broadcast. The rest are looked up in hash
ranges of bounded size, as in counting, so neither the vocabulary nor the tree has a size limit.
Counting handles one n-gram order at a time and therefore needs at most 20 bytes of disk per token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray, run_start_mask, tally
from leadmill.llm.counting import (
    Bitmap,
    rebatch_arrays,
    pack_by_hash_range,
    unpack_columns,
)
from leadmill.llm.hashing import GOLDEN_GAMMA, HashTable, mix64, hash_words
from leadmill.llm.tasks import (
    Batches,
    as_uint64,
    combine_batches,
    map_groups,
    map_partitions,
    map_texts,
    materialize_result,
)
from leadmill.operators.relational import skew_join, union_all
from leadmill.scratch import materialize

MAX_BROADCAST_ENTRIES = 2**20

_START, _END = mix64(np.arange(2, dtype=np.uint64))
_IS_TOKEN_SQL = f"words = 1 AND gram <> {_START.view(np.int64)}L"
_ENTRY_EXPRS = (
    "gram",
    f"IF({_IS_TOKEN_SQL}, log10(count + 1), 0) AS log_count",
    "change",
)
# Size bounds of the broadcast filter, in bits. Saturation adds false positives but never false negatives.
_FEWEST_CELLS, _MOST_CELLS = 2**16, 2**29
_BUCKETS_PER_ENTRY = 32
# Number of n-grams a task holds in memory, either buffered before a shuffle or as one hash range after it.
_HELD_GRAMS = 2**19


@dataclass(frozen=True)
class SuffixTree:
    """A trained probabilistic suffix tree.

    ``grams`` has the columns ``gram`` (n-gram hash), ``words`` (n-gram order), ``count`` and
    ``change`` (log10 probability delta).
    """

    grams: DataFrame
    depth: int
    train_tokens: int
    vocabulary: int


def train_suffix_tree(
    docs: DataFrame,
    depth: int = 3,
    min_count: int = 4,
    min_share: float = 0.0,
    min_divergence: float = 10.0,
    smoothing: float = 8.0,
) -> SuffixTree:
    """Train a tree with contexts of up to ``depth`` words from exact counts over ``docs.text``.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. An end token is appended to
    each text, so a null or empty text has only that token. Duplicate rows are all counted. An empty
    input yields a tree with no vocabulary that scores every text 0.

    A word is tested after a context if they occur together at least ``min_count`` times, regardless
    of corpus size; ``min_share`` optionally also requires a fraction of all tokens. The word passes
    if the context count times the Kullback-Leibler divergence of its probability from the parent's
    is at least ``min_divergence`` nats. ``smoothing`` is the pseudocount given to the parent's
    prediction.
    """
    if depth < 1 or smoothing <= 0:
        raise ValueError("depth and smoothing must be positive.")

    def build_tree() -> DataFrame:
        texts = docs.select("text")
        counts = materialize(_count_tokens(texts), "counts")
        num_tokens, vocab_size = _count_token_totals(counts)
        min_support = max(min_count, min_share * num_tokens)
        num_ranges = num_tokens // _HELD_GRAMS + 1
        frequent_ngrams = {
            n: materialize(
                _find_frequent_ngrams(texts, n, min_support, num_ranges), "counts"
            )
            for n in range(depth + 1, 1, -1)
        }
        level = counts.filter(F.col("count") >= min_support).withColumn(
            "rate", (F.col("count") + 1) / (num_tokens + vocab_size + 1)
        )
        deltas = []
        for n in range(2, depth + 2):
            level = _build_next_level(
                frequent_ngrams[n], level, min_divergence, smoothing
            )
            divergent = level.filter("diverges")
            deltas += [
                divergent.selectExpr(
                    "gram",
                    "words",
                    "count",
                    "log10(rate / (rest * parent_rate)) AS change",
                ),
                divergent.groupBy(F.col("context").alias("gram"))
                .agg(
                    F.max("seen").alias("count"), F.log10(F.max("rest")).alias("change")
                )
                .withColumn("words", F.lit(n - 1)),
            ]
        root = counts.selectExpr("gram", "words", "count", "0D AS change")
        by_ngram = union_all([root, *deltas]).groupBy("gram", "words", "count")
        return by_ngram.agg(F.sum("change").alias("change"))

    ngrams = materialize_result(docs.sparkSession, build_tree, "tree")
    return SuffixTree(ngrams, depth, *_count_token_totals(ngrams))


def score_texts(
    docs: DataFrame, tree: SuffixTree, broadcast_entries: int = MAX_BROADCAST_ENTRIES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row's ``text``.

    ``base_score`` uses only the unigram root; ``score`` uses the full tree. A null or empty text is
    a single end token. Every input row produces a result, including duplicate rows and rows with
    duplicate or null ids. Other columns are ignored. At most ``broadcast_entries`` n-grams are
    broadcast; this limit does not affect results. An empty input returns no rows. Long texts are not
    truncated and need about 100 bytes of memory per word. Invalid UTF-8 bytes are treated as
    ordinary word characters.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _compute_scores(docs, tree, broadcast_entries),
        "scores",
    )


def _compute_scores(
    docs: DataFrame, tree: SuffixTree, broadcast_entries: int
) -> DataFrame:
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        _FrequentNgramTable(tree, broadcast_entries)
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **frequent_bc.value.sums(_tokenize(batch["text"])),
                }
            )

    sum_fields = "n_tokens bigint, known bigint, log_counts double, change double"
    schema = f"doc_id bigint, {sum_fields}, others binary"
    partial_scores = map_texts(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), score_batches, schema
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare = tree.grams.filter(F.col("count") < frequent_bc.value.least_count)
    rare_sums = _look_up(
        partial_scores.select("row", "others"),
        rare,
        frequent_bc.value.left_out // _HELD_GRAMS + 1,
    )
    log_normalizer = log10(tree.train_tokens + tree.vocabulary + 1)
    base_score = (
        F.expr("log_counts + coalesce(more_log_counts, 0)")
        - F.col("n_tokens") * log_normalizer
    )
    return partial_scores.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("known + coalesce(more_known, 0) AS n_known"),
        base_score.alias("base_score"),
        (base_score + F.expr("change + coalesce(more_change, 0)")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    """Return each text's word hashes between a start token (used only as context) and an end token."""
    words = hash_words(RaggedArray.from_binary(texts))
    tokens = RaggedArray.of(
        np.full(len(words.values) + 2 * len(words), _END), words.lengths + 2
    )
    tokens.values[tokens.starts] = _START
    tokens.values[RaggedArray.ranges(tokens.starts + 1, words.lengths).values] = (
        words.values
    )
    return tokens


def _combine_hashes(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash n-grams from their context (all but the last word) and suffix (all but the first) hashes."""
    return mix64(contexts * GOLDEN_GAMMA + suffixes)


def _iter_higher_order_ngrams(
    tokens: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For orders 2 to ``depth + 1``, yield the hash of the n-gram ending at each token and a validity mask.

    An n-gram is valid if it does not cross a text boundary.
    """
    ngrams = tokens
    is_valid = np.ones(len(tokens), bool)
    not_start = tokens != _START
    for _ in range(depth):
        ngrams = _combine_hashes(np.roll(ngrams, 1), ngrams)
        is_valid = np.roll(is_valid, 1) & not_start
        yield ngrams, is_valid


def _choose_filter_size(target_bits: int) -> int:
    """Round ``target_bits`` up to a power of two, clamped to the filter size bounds."""
    return min(2 ** (max(target_bits, _FEWEST_CELLS) - 1).bit_length(), _MOST_CELLS)


def _hash_buckets(ngrams: np.ndarray, num_buckets: int) -> np.ndarray:
    return ngrams.view(np.int64) & num_buckets - 1


def _might_contain(bitmap: Bitmap, ngrams: np.ndarray) -> np.ndarray:
    return bitmap.holds(_hash_buckets(ngrams, 8 * len(bitmap.bits)))


def _iter_token_buffers(batches: Batches) -> Iterator[np.ndarray]:
    return rebatch_arrays(
        (_tokenize(batch["text"]).values for batch in batches), _HELD_GRAMS
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for unique_tokens, counts in map(tally, _iter_token_buffers(batches)):
            yield pa.record_batch(
                {"gram": unique_tokens.view(np.int64), "count": counts}
            )

    partial_counts = map_texts(texts, count_partition, "gram bigint, count bigint")
    return partial_counts.groupBy("gram").agg(
        F.lit(1).alias("words"), F.sum("count").alias("count")
    )


def _find_frequent_ngrams(
    texts: DataFrame, n: int, min_support: float, num_ranges: int
) -> DataFrame:
    """Return n-grams of order ``n`` seen at least ``min_support`` times, with their ``context`` and ``suffix``."""

    def sum_by_ngram(
        ngrams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(ngrams)
        run_starts = np.flatnonzero(run_start_mask(ngrams[order]))
        return order[run_starts], np.add.reduceat(
            counts[order], run_starts, dtype=np.int64
        )

    def count_partition(batches: Batches) -> Batches:
        for tokens in _iter_token_buffers(batches):
            *_, (subgrams, _), (ngrams, is_valid) = (
                tokens,
                None,
            ), *_iter_higher_order_ngrams(tokens, n - 1)
            idx = np.flatnonzero(is_valid)
            unique_idx, counts = sum_by_ngram(ngrams[idx], np.ones(len(idx), np.uint8))
            idx = idx[unique_idx]
            counts = counts.astype(np.uint32)
            yield pack_by_hash_range(
                ngrams[idx],
                num_ranges,
                context=subgrams[idx - 1],
                suffix=subgrams[idx],
                count=counts,
            )

    def merge_counts(batches: Batches) -> Batches:
        dtypes = {"context": np.uint64, "suffix": np.uint64, "count": np.uint32}
        contexts, suffixes, counts = unpack_columns(combine_batches(batches), **dtypes)
        ngrams = _combine_hashes(contexts, suffixes)
        idx, counts = sum_by_ngram(ngrams, counts)
        idx = idx[counts >= min_support]
        counts = counts[counts >= min_support]
        key_columns = {
            "gram": ngrams[idx],
            "context": contexts[idx],
            "suffix": suffixes[idx],
        }
        yield pa.record_batch(
            {name: keys.view(np.int64) for name, keys in key_columns.items()}
            | {"count": counts}
        )

    packed = map_texts(
        texts,
        count_partition,
        "range bigint, context binary, suffix binary, count binary",
    )
    frequent = map_groups(
        packed,
        "range",
        merge_counts,
        "gram bigint, context bigint, suffix bigint, count bigint",
    )
    return frequent.withColumn("words", F.lit(n))


def _look_up(queries: DataFrame, ngrams: DataFrame, num_ranges: int) -> DataFrame:
    """Join each query's ``others`` n-grams to the tree's ``ngrams`` and sum the matches per ``row``.

    This is a partitioned hash join: a task holds one hash range of ``ngrams`` in memory at a time and
    streams that range's queries through it. The matches are then shuffled by row hash for aggregation.
    """
    sum_dtypes = {"known": np.int64, "log_counts": float, "change": float}
    num_row_ranges = (
        queries.selectExpr("coalesce(sum(length(others)), 0) div 8").first()[0]
        // _HELD_GRAMS
        + 1
    )

    def pack_build_side(batches: Batches) -> Batches:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in batch.column_names}
            yield pack_by_hash_range(as_uint64(batch["gram"]), num_ranges, **columns)

    def pack_probe_side(batches: Batches) -> Batches:
        for batch in batches:
            candidates = RaggedArray.from_binary(batch["others"], np.uint64)
            row_ids = np.repeat(batch["row"].to_numpy(), candidates.lengths)
            yield pack_by_hash_range(
                candidates.values, num_ranges, gram=candidates.values, row=row_ids
            )

    def join_range(batches: Batches) -> Batches:
        buffered, table = [], None
        for batch in batches:
            if num_build_rows := batch["row"].null_count:
                buffered.append(batch[:num_build_rows])
            if num_build_rows == len(batch) or not buffered:
                continue
            if table is None:
                keys, *values = unpack_columns(
                    combine_batches(buffered),
                    gram=np.uint64,
                    log_count=float,
                    change=float,
                )
                table = HashTable.of(mix64(keys), np.arange(len(keys), dtype=np.int32))
            keys, row_ids = unpack_columns(
                batch[num_build_rows:], gram=np.uint64, row=np.int64
            )
            entries, found = table.get(mix64(keys))
            log_counts, deltas = (column[entries[found]] for column in values)
            row_ids, sums = sum_by_row(
                row_ids[found], log_counts > 0, log_counts, deltas
            )
            yield pack_by_hash_range(
                mix64(row_ids.view(np.uint64)), num_row_ranges, row=row_ids, **sums
            )

    def sum_by_row(
        row_ids: np.ndarray, *columns: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        order = np.argsort(row_ids, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(row_ids[order]))
        sums = (np.add.reduceat(column[order], run_starts) for column in columns)
        return row_ids[order[run_starts]], dict(zip(sum_dtypes, sums))

    def merge_sums(batches: Batches) -> Batches:
        row_ids, sums = sum_by_row(
            *unpack_columns(combine_batches(batches), row=np.int64, **sum_dtypes)
        )
        yield pa.record_batch(
            {"row": row_ids} | {f"more_{name}": total for name, total in sums.items()}
        )

    def make_schema(*columns: str) -> str:
        return ", ".join(["range bigint", *(f"{column} binary" for column in columns)])

    build_side = map_partitions(
        ngrams.selectExpr(*_ENTRY_EXPRS),
        pack_build_side,
        make_schema("gram", "log_count", "change"),
    )
    join_input = union_all(
        [
            build_side,
            map_partitions(queries, pack_probe_side, make_schema("gram", "row")),
        ]
    )
    matches = map_groups(
        join_input,
        "range",
        join_range,
        make_schema("row", *sum_dtypes),
        order=[F.isnotnull("row")],
    )
    output_schema = (
        "row bigint, more_known bigint, more_log_counts double, more_change double"
    )
    return map_groups(matches, "range", merge_sums, output_schema)


def _count_token_totals(ngrams: DataFrame) -> tuple[int, int]:
    """Return the total and distinct training token counts."""
    return tuple(
        ngrams.filter(_IS_TOKEN_SQL)
        .selectExpr("coalesce(sum(count), 0)", "count(*)")
        .first()
    )


def _build_next_level(
    ngrams: DataFrame, prev_level: DataFrame, min_divergence: float, smoothing: float
) -> DataFrame:
    """Compute ``rate``, the conditional probability of each n-gram's last word, from ``prev_level``.

    ``rest`` is the context's backoff weight: it scales the parent's probability for non-divergent words.
    """
    divergence_sql = """count * ln(count / seen / parent_rate)
        + coalesce((seen - count) * ln((1 - count / seen) / (1 - parent_rate)), 0)"""
    candidates = (
        ngrams.join(
            prev_level.selectExpr("gram AS context", "count AS seen"), "context"
        )
        .join(prev_level.selectExpr("gram AS suffix", "rate AS parent_rate"), "suffix")
        .withColumn("diverges", F.expr(divergence_sql) >= min_divergence)
    )
    candidates = materialize(candidates, "tested")
    backoff_sql = f"((max(seen) - sum(count)) / (1 - sum(parent_rate)) + {smoothing}D) / (max(seen) + {smoothing}D)"
    backoff_weights = (
        candidates.filter("diverges")
        .groupBy("context")
        .agg(F.expr(backoff_sql).alias("rest"))
    )
    smoothed_rate_sql = f"(count + {smoothing}D * parent_rate) / (seen + {smoothing}D)"
    rate = F.expr(f"IF(diverges, {smoothed_rate_sql}, coalesce(rest, 1) * parent_rate)")
    return skew_join(candidates, backoff_weights, ["context"]).withColumn("rate", rate)


class _FrequentNgramTable:
    """Lookup table of n-grams seen at least ``least_count`` times, plus a bitmap filter of all non-unigrams."""

    def __init__(self, tree: SuffixTree, max_entries: int) -> None:
        histogram = dict(tree.grams.groupBy(F.length(F.bin("count"))).count().collect())
        table_sizes = (
            sum(size for bits, size in histogram.items() if bits > power)
            for power in range(64)
        )
        self.least_count = next(
            2**power for power, size in enumerate(table_sizes) if size <= max_entries
        )
        entries = (
            tree.grams.filter(F.col("count") >= self.least_count)
            .selectExpr(*_ENTRY_EXPRS)
            .toArrow()
        )
        self.left_out = sum(histogram.values()) - len(entries)
        self._entries = HashTable.of(
            as_uint64(entries["gram"]), np.arange(1, len(entries) + 1, dtype=np.int32)
        )
        self._log_counts, self._changes = (
            np.append(0.0, entries[name]) for name in ("log_count", "change")
        )
        filter_size = _choose_filter_size(_BUCKETS_PER_ENTRY * sum(histogram.values()))
        buckets = tree.grams.filter("words > 1").selectExpr(
            f"gram & {filter_size - 1} AS cell"
        )
        self._occupied = Bitmap.gather(buckets, filter_size)
        self._depth = tree.depth

    def sums(self, tokens: RaggedArray) -> dict[str, np.ndarray | pa.Array]:
        """Return per-text sums over this table's n-grams, and in ``others`` the misses that may be in the tree."""
        entries, found = self._entries.get(tokens.values)
        log_counts = self._log_counts[entries]
        deltas = self._changes[entries]
        misses = [(np.flatnonzero(~found), tokens.values[~found])]
        for ngrams, is_valid in _iter_higher_order_ngrams(tokens.values, self._depth):
            positions = np.flatnonzero(
                _might_contain(self._occupied, ngrams) & is_valid
            )
            entries, found = self._entries.get(ngrams[positions])
            deltas[positions] += self._changes[entries]
            misses.append((positions[~found], ngrams[positions[~found]]))
        positions, missed_ngrams = map(np.concatenate, zip(*misses))
        order = np.argsort(positions, kind="stable")
        misses_by_text = RaggedArray(
            missed_ngrams[order], np.searchsorted(positions[order], tokens.offsets)
        )
        return {
            "n_tokens": tokens.lengths - 1,
            "known": tokens.holding(log_counts > 0).sums(),
            "log_counts": tokens.holding(log_counts).sums(),
            "change": tokens.holding(deltas).sums(),
            "others": misses_by_text.to_binary(),
        }
