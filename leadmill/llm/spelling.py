"""Group the words of a corpus with their misspellings using range searches on letter-count vectors.

A substitution decrements one count and increments another, and a deletion decrements one count, so
words at edit distance one have count vectors within an L1 distance of two. Words are indexed in k-d
trees by length. Each word queries the trees for its own length and for one letter less, pruning
out-of-range bounding boxes, and the candidates are then verified letter by letter.

The top levels of each length's tree are built from a sample and broadcast. Their leaves are *cells*,
or spatial partitions: one task indexes a whole cell and streams through the query words whose search
range overlaps it. The sample only affects load balancing, and oversized cells are salted.
"""

from collections.abc import Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray
from leadmill.llm.hashing import GOLDEN_GAMMA, mix64
from leadmill.llm.kd_tree import KdTree, letter_count_vectors
from leadmill.llm.tasks import (
    Batches,
    combine_batches,
    map_groups,
    map_partitions,
    materialize_result,
)
from leadmill.operators.relational import skew_join
from leadmill.parallel import repartition_if_small
from leadmill.scratch import materialize

WORDS_PER_CELL = 2**15

_WORD_PATTERN = "[a-zÀ-ÿ]+"
_SAMPLED_PER_CELL, _MOST_SAMPLED = 64, 2**17
_QUERIES_AT_ONCE, _LETTERS_AT_ONCE = 2**9, 2**22


class _RoutingRole(IntEnum):
    """Whether a word is routed to a cell to be indexed or as a query. Tasks receive rows in this order."""

    HELD = 0
    ASKS_AT_HOME = 1
    ASKS_NEXT_DOOR = 2
    ASKS_SHORTER = 3


def extract_words(docs: DataFrame) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each run of A-Z, a-z and U+00C0 to U+00FF in ``text``.

    Only A-Z are lowercased. Null or empty texts yield no words, invalid UTF-8 bytes act as
    delimiters, and duplicate rows are not removed. Other columns are ignored. Very long texts are
    processed without chunking.
    """
    lowercased = F.translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    words = F.explode(F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0))
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", words.alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    cell_words: int = WORDS_PER_CELL,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency, and ``n_near`` is the number of qualifying words at edit distance
    one. ``form`` is the most frequent of those neighbours, with ties broken by code point order,
    provided that its frequency ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are
    null. ``root`` is the last word in the chain of ``form`` links, or the word itself if it has none.

    Null, empty and malformed words are dropped and other columns are ignored. Empty input returns
    no rows. Very long words are compared in full. ``cell_words`` does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form."
        )

    def build_spellings() -> DataFrame:
        long_enough = occurrences.filter(F.length("word") >= max(min_length, 1))
        counts = long_enough.groupBy("word").agg(F.count("*").alias("n"))
        words = materialize(
            counts.filter(f"n >= {min_count} AND is_valid_utf8(word)"), "words"
        )
        neighbours = find_one_edit_pairs(words, cell_words).selectExpr(
            "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
        )
        best_form_sql = f"min(struct(-other_n AS rank, other)) FILTER (WHERE other_n >= {min_ratio} * n) AS best"
        neighbour_stats = neighbours.groupBy("word").agg(
            F.count("*").alias("n_near"), F.expr(best_form_sql)
        )
        forms = words.join(neighbour_stats, "word", "left").selectExpr(
            "word",
            "best.other AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "-best.rank AS form_n",
        )
        forms = materialize(forms, "forms")
        return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )

    return materialize_result(occurrences.sparkSession, build_spellings, "spellings")


def find_one_edit_pairs(
    words: DataFrame, cell_words: int = WORDS_PER_CELL
) -> DataFrame:
    """Return each unordered pair of words that differ by one inserted, deleted or substituted code point.

    ``words`` must be a materialized table of distinct, non-empty ``word`` values, each with a count
    ``n``. The result has columns ``word``, ``n``, ``other`` and ``other_n``. Each task indexes about
    ``cell_words`` words at a time, and at most roughly twice that.
    """
    spark, total = words.sparkSession, words.count()
    partition_trees = spark.sparkContext.broadcast(
        _build_partition_trees(words, total, cell_words)
    )
    routed = map_partitions(
        repartition_if_small(words.selectExpr("word", "bigint(n) AS n")),
        lambda batches: (
            output
            for batch in batches
            for output in _route_words(batch, partition_trees.value)
        ),
        "word string, n bigint, cell bigint, role bigint",
    )
    routed = materialize(routed, "routed")
    is_indexed = F.col("role") == _RoutingRole.HELD.value
    salt_counts = (
        routed.filter(is_indexed)
        .groupBy("cell")
        .agg(F.ceil(F.count("*") / (2 * cell_words)).alias("shares"))
    )
    salts = F.when(is_indexed, F.expr("array(pmod(xxhash64(word), shares))")).otherwise(
        F.expr("sequence(0, shares - 1)")
    )
    salted = skew_join(routed, salt_counts, ["cell"], "inner").withColumn(
        "share", F.explode(salts)
    )
    return map_groups(
        salted.selectExpr("word", "n", "xxhash64(cell, share) AS cell", "role"),
        "cell",
        _search_cell,
        "word string, n bigint, other string, other_n bigint",
        order=["role"],
        most_tasks=spark.sparkContext.defaultParallelism + 4 * total // cell_words,
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops per pass."""
    links = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = materialize(
            links.join(links.toDF("root", "further"), "root", "left"), "links"
        )
        links = next_hops.selectExpr("word", "coalesce(further, root) AS root")
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return links


def _group_by_length(
    words: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    lengths = pc.utf8_length(words["word"]).to_numpy()
    for length in np.unique(lengths).tolist():
        yield length, words.filter(lengths == length)


def _letters(words: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, one row per word."""
    joined = "".join(words["word"].to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _build_partition_trees(
    words: DataFrame, total: int, cell_words: int
) -> dict[int, KdTree]:
    """Build a tree for each length that needs multiple cells, with up to about ``cell_words`` words per leaf."""
    sample_rate = min(_SAMPLED_PER_CELL / cell_words, _MOST_SAMPLED / max(total, 1), 1)
    sample = words.filter(
        f"pmod(xxhash64(word), {2**40}) < {int(sample_rate * 2**40)}"
    ).select("word")
    return {
        length: KdTree.build(
            letter_count_vectors(_letters(group)), sample_rate * cell_words, tight=False
        )
        for length, group in _group_by_length(sample.limit(_MOST_SAMPLED).toArrow())
        if len(group) > sample_rate * cell_words
    }


def _route_words(words: pa.RecordBatch, partition_trees: dict[int, KdTree]) -> Batches:
    """Route each word to the cell that indexes it and to every cell it must query.

    To avoid duplicate pairs, a word queries other cells of the same length only if they have a higher ID.
    """
    for length, group in _group_by_length(words):
        points = letter_count_vectors(_letters(group))
        single_leaf = KdTree.build(points[:1], tight=False)
        tree = partition_trees.get(length, single_leaf)
        shorter_tree = partition_trees.get(length - 1, single_leaf)
        all_rows = np.arange(len(group))
        home_cells = tree.leaves_of(points)
        query_rows, cells = tree.search(points, surplus=1, deficit=1)
        is_higher_cell = cells > home_cells[query_rows]
        for role, cell_length, (rows, leaves) in (
            (_RoutingRole.HELD, length, (all_rows, home_cells)),
            (_RoutingRole.ASKS_AT_HOME, length, (all_rows, home_cells)),
            (
                _RoutingRole.ASKS_NEXT_DOOR,
                length,
                (query_rows[is_higher_cell], cells[is_higher_cell]),
            ),
            (
                _RoutingRole.ASKS_SHORTER,
                length - 1,
                shorter_tree.search(points, surplus=1, deficit=0),
            ),
        ):
            routed = group.take(rows).append_column(
                "cell", pa.array(cell_length << 32 | leaves)
            )
            yield routed.append_column("role", pa.array(np.full(len(rows), role.value)))


def _search_cell(batches: Batches) -> Batches:
    index_batches, index = [], None
    for batch in batches:
        roles = batch["role"].to_numpy()
        for role in np.unique(roles):
            words = batch.select(["word", "n"]).filter(roles == role)
            if role == _RoutingRole.HELD:
                index_batches.append(words)
                continue
            index = index or _CellIndex(combine_batches(index_batches))
            for start in range(0, len(words), _QUERIES_AT_ONCE):
                for pairs in index.near(words[start : start + _QUERIES_AT_ONCE]):
                    is_self_join = role == _RoutingRole.ASKS_AT_HOME
                    yield (
                        pairs.filter(pc.less(pairs["word"], pairs["other"]))
                        if is_self_join
                        else pairs
                    )


class _CellIndex:
    """A k-d tree index of equal-length words. Words in a leaf share one count vector, as anagrams do.

    A single edit leaves either the first or the second half of a word unchanged. Each leaf is also
    indexed by the hash of each half, so a query is not compared with every anagram in the leaf.
    """

    def __init__(self, words: pa.RecordBatch) -> None:
        self._words = words
        self._letters = _letters(words)
        points = letter_count_vectors(self._letters)
        self._tree = KdTree.build(points)
        leaves = self._tree.leaves_of(points).astype(np.uint64)
        keys = [
            leaves * GOLDEN_GAMMA + half_hash
            for half_hash in self._halves(self._letters)
        ]
        self._orders = [(np.argsort(key), np.sort(key)) for key in keys]

    def near(self, queries: pa.RecordBatch) -> Batches:
        """Pair each query with the indexed words at edit distance one.

        ``queries`` must all be the same length as the indexed words, or all one letter longer.
        """
        letters = _letters(queries)
        is_substitution = letters.shape[1] == self._letters.shape[1]
        query_rows, leaves = self._tree.search(
            letter_count_vectors(letters), surplus=1, deficit=int(is_substitution)
        )
        for half_index, (half_hash, (order, keys)) in enumerate(
            zip(self._halves(letters), self._orders)
        ):
            probe_keys = leaves.astype(np.uint64) * GOLDEN_GAMMA + half_hash[query_rows]
            for hits, positions in _iter_key_matches(
                probe_keys, keys, _LETTERS_AT_ONCE // letters.shape[1] + 1
            ):
                rows = query_rows[hits]
                candidates = order[positions]
                is_match = _is_one_edit_apart(
                    letters[rows], self._letters[candidates], bool(half_index)
                )
                columns = (
                    queries.take(rows[is_match]).columns
                    + self._words.take(candidates[is_match]).columns
                )
                yield pa.record_batch(columns, ["word", "n", "other", "other_n"])

    def _halves(self, letters: np.ndarray) -> list[np.ndarray]:
        length = self._letters.shape[1]
        halves = letters[:, : length // 2], letters[:, length // 2 - length :]
        return [
            half @ mix64(np.arange(half.shape[1], dtype=np.uint64)) for half in halves
        ]


def _iter_key_matches(
    sought: np.ndarray, keys: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of equal values in ``sought`` and the sorted ``keys``, about ``batch_size`` at a time."""
    lower_bounds = np.searchsorted(keys, sought)
    hits = np.flatnonzero(keys.take(lower_bounds, mode="clip") == sought)
    counts = np.searchsorted(keys, sought[hits], side="right") - lower_bounds[hits]
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // batch_size)) + 1
    for batch_hits, batch_counts in zip(
        np.split(hits, split_points), np.split(counts, split_points)
    ):
        yield np.repeat(batch_hits, batch_counts), RaggedArray.ranges(
            lower_bounds[batch_hits], batch_counts
        ).values


def _is_one_edit_apart(
    asked: np.ndarray, candidates: np.ndarray, in_first_half: bool
) -> np.ndarray:
    """Check that each pair of rows is one edit apart, with the first mismatch in the given half."""
    length = candidates.shape[1]
    prefix_len = np.logical_and.accumulate(asked[:, :length] == candidates, axis=1).sum(
        axis=1
    )
    suffix_len = np.logical_and.accumulate(
        (asked[:, -length:] == candidates)[:, ::-1], axis=1
    ).sum(axis=1)
    one_edit = (
        prefix_len + suffix_len == length - 1
        if asked.shape[1] == length
        else prefix_len + suffix_len >= length
    )
    return one_edit & ((prefix_len < length // 2) == in_first_half)
