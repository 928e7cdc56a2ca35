"""Detect benchmark contamination in documents using SimHash over item-sized windows.

1. A single scan of the documents extracts candidate *passages*: spans with enough benchmark shingles
   to contain a similar window. The prefilter uses a bounded-size bitmap and has no false negatives.
2. Items are bucketed into size classes about 20% apart, by the minimum length a copy must retain. Every
   window of that size in an item is fingerprinted, so a truncated copy still has a match at distance 0.
3. Windows of those sizes slide over the passages one word at a time, and a multi-index lookup finds all
   item fingerprints within the Hamming radius.
4. Each candidate is verified by computing the exact weighted Jaccard similarity between the shingles of
   the item and those of every item-length window around the candidate.

Fingerprints are built from word bigrams, which are less sensitive to edits than shingles. Only passages
are shuffled, not the full corpus. Each task holds one bounded-size block of items in memory and streams
the passages against it.
"""

import logging
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray, gather_spans, iter_bounded_slices
from leadmill.llm.counting import Bitmap
from leadmill.llm.hashing import (
    PUNCTUATION_TABLE,
    hash_ngrams,
    shingles,
    hash_words,
    find_word_spans,
)
from leadmill.llm.simhash import HammingIndex, window_simhashes
from leadmill.llm.tasks import (
    Batches,
    as_uint64,
    combine_batches,
    map_groups,
    map_texts,
    materialize_result,
)
from leadmill.operators.relational import first_per_group, union_all
from leadmill.scratch import materialize

BLOCK_BYTES = 2**19

# Conventional n-gram overlap threshold for contamination (Brown et al., NeurIPS 2020).
EXCERPT_WORDS = 13

_CELLS_PER_SHINGLE, _MOST_CELLS = 256, 2**28
_PASSAGE_BYTES_PER_TASK = 2**22
_ITEM, _WEIGHT, _PASSAGE = range(3)

# Tolerance for floating-point rounding when comparing sums of weights.
_FLOAT_TOLERANCE = 1e-9
_LEAK_TYPE = pa.struct(
    {
        "passage": "int64",
        "item": "int64",
        "first_word": "int64",
        "n_words": "int64",
        "similarity": "double",
    }
)

_log = logging.getLogger(__name__)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 11,
    block_bytes: int = BLOCK_BYTES,
    excerpt_words: int | None = None,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and item (``item_id``, ``text``) found in it.

    The output has ``doc_id``, ``item_id``, and the ``first_word``, ``n_words`` and ``similarity`` of
    the most similar window (the earliest on ties). Matching ignores Unicode case and ASCII
    punctuation. A shingle that occurs in k distinct item texts has weight ``1 / (1 + ln k)``, which
    down-weights instructions shared by all items. A pair matches if an item-length window, or the
    entire text if shorter, reaches ``min_similarity`` and has a 64-bit fingerprint within Hamming
    distance ``radius`` of one of the item's. Verbatim copies are always detected, and edited copies
    are likely to be.

    If ``excerpt_words`` is set, excerpts of that length also match, e.g. in texts that have had
    passages removed. A verbatim span a third longer than that is always detected, unless it also
    occurs in other item texts: a shared instruction alone is not a leak. The longest window wins ties.

    Null and empty texts never match. Neither do ``unsearched_items``, for which a warning is logged.
    Duplicate items are deduplicated. Each row of ``docs`` is matched independently, even if its id is
    null or duplicated. Other columns are ignored. The result is empty if either input is empty. Very
    long texts are not chunked and need tens of times their size in memory.
    """
    if shingle_words < 2:
        raise ValueError("A shingle needs at least two words.")
    if excerpt_words is not None and excerpt_words < shingle_words:
        raise ValueError("An excerpt needs at least one shingle.")

    def build() -> DataFrame:
        items = materialize(_items(benchmark, shingle_words), "items")
        searchable = f"size >= {shingle_words}"
        if excerpt_words:
            items = materialize(
                items.unionByName(_build_excerpts(items, excerpt_words, shingle_words)),
                "items",
            )
        num_skipped, total_words, min_item_words = items.selectExpr(
            f"count_if(NOT {searchable})",
            "coalesce(sum(size), 0)",
            f"min(size) FILTER (WHERE {searchable})",
        ).first()
        if num_skipped:
            _log.warning(
                "%d benchmark items are too short to be searched; see unsearched_items",
                num_skipped,
            )
        num_blocks = 8 * total_words // block_bytes + 1
        items = items.filter(searchable).withColumn(
            "block", F.pmod("item", F.lit(num_blocks))
        )
        num_cells = min(
            2 ** (_CELLS_PER_SHINGLE * (total_words + 1)).bit_length(), _MOST_CELLS
        )
        cells = items.selectExpr("explode(shingles) AS shingle").selectExpr(
            f"shingle & {num_cells - 1} AS cell"
        )
        min_words = _choose_window_size((min_item_words or 0) - 1, min_similarity) + 1
        passages = _find_candidate_passages(
            docs,
            Bitmap.gather(cells, num_cells),
            shingle_words,
            min_similarity,
            min_words,
        )
        passages = materialize(passages, "passages")
        matches = _find_best_windows(
            passages, items, num_blocks, shingle_words, min_similarity, radius
        )
        best = first_per_group(
            matches,
            ["row", "item"],
            [-F.round("similarity", 9), -F.col("n_words"), "first_word"],
        )
        return best.select("doc_id", "item_id", "first_word", "n_words", "similarity")

    return materialize_result(docs.sparkSession, build, "leaks")


def unsearched_items(benchmark: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items shorter than a shingle, which could occur in any text."""
    short_items = _items(benchmark, shingle_words).filter(f"size < {shingle_words}")
    return short_items.selectExpr("item_id", "size AS n_words")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark item. ``options`` are passed to ``find_leaks``."""
    hashed_docs = docs.select(
        F.unhex(F.md5("text")).alias("doc_id"), "text", F.struct("*").alias("row")
    )
    leaked_ids = materialize(
        find_leaks(hashed_docs, benchmark, **options).select("doc_id").distinct(),
        "leaked",
    )
    return hashed_docs.join(leaked_ids, "doc_id", "left_anti").select("row.*")


def _items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct ``item`` with its text hash (``wording``), ``size``, ``words`` and ``shingles``."""

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            words = _words(batch["text"])
            item_shingles = shingles(words, width)
            shingle_lists = item_shingles.holding(
                item_shingles.values.view(np.int64)
            ).to_lists()
            names = ["item_id", "item", "wording", "size", "words", "shingles"]
            yield pa.record_batch(
                [*batch.columns[:3], words.lengths, words.to_binary(), shingle_lists],
                names,
            )

    distinct_items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "text"
    ).distinct()
    hash_exprs = "xxhash64(item_id, text) AS item", "xxhash64(text) AS wording"
    texts = distinct_items.selectExpr("item_id", *hash_exprs, "text")
    numeric_fields = "item_id bigint, item bigint, wording bigint, size bigint"
    return map_texts(
        texts, tokenize, f"{numeric_fields}, words binary, shingles array<bigint>"
    )


def _build_excerpts(items: DataFrame, length: int, width: int) -> DataFrame:
    """Return ``length``-word excerpts as extra item rows, with a stride of a third of ``length``.

    Excerpts that occur in more than one item text are excluded.
    """
    start_expr = f"explode(sequence(0, int(size) - {length})) AS start"
    windows = (
        items.filter(f"size > {length}")
        .selectExpr("*", start_expr)
        .withColumns(
            {
                "sought": F.expr(
                    f"start % {max(length // 3, 1)} = 0 OR start + {length} = size"
                ),
                "size": F.lit(length).cast("bigint"),
                "words": F.expr(f"substring(words, 8 * start + 1, {8 * length})"),
                "shingles": F.expr(f"slice(shingles, start + 1, {length - width + 1})"),
            }
        )
    )
    shared_windows = (
        windows.groupBy("words")
        .agg(F.expr("min(wording) < max(wording) AS shared"))
        .filter("shared")
    )
    return (
        windows.filter("sought")
        .join(shared_windows, "words", "left_anti")
        .select(*items.columns)
    )


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Return, per block, the ``weight`` of each ``shingle`` that occurs in multiple texts benchmark-wide."""
    return (
        items.select("block", "wording", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count_distinct("wording").alias("texts"),
            F.collect_set("block").alias("blocks"),
        )
        .filter("texts > 1")
        .selectExpr(
            "explode(blocks) AS block", "shingle", "1 / (1 + ln(texts)) AS weight"
        )
    )


def _find_candidate_passages(
    docs: DataFrame, known: Bitmap, width: int, share: float, min_words: int
) -> DataFrame:
    """Extract the ``words`` covered by spans where at least ``share`` of the shingles hit the ``known`` bitmap.

    Shingles absent from the benchmark have the maximum weight, so the hit rate is an upper bound on a
    window's similarity. Each passage has its source ``row``, its ``start`` offset, and a ``whole`` flag
    that is set if it covers the entire text.
    """
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(known)

    def extract_passages(batches: Batches) -> Batches:
        for batch in batches:
            words = _words(batch["text"])
            bitmap = bitmap_broadcast.value
            doc_shingles = shingles(words, width)
            scores = (
                bitmap.holds(
                    doc_shingles.values.view(np.int64) & 8 * len(bitmap.bits) - 1
                )
                - share
                + 1e-6
            )
            # Subtract a large penalty at each text boundary so that no span crosses it.
            prefix_sums = np.cumsum(scores) - doc_shingles.owners() * 2.0 * len(scores)
            covered = np.maximum.accumulate(prefix_sums[::-1])[
                ::-1
            ] >= np.minimum.accumulate(prefix_sums - scores)
            span_starts, lengths = find_word_spans(doc_shingles, covered)
            rows = doc_shingles.owner_of(span_starts)
            starts = span_starts - doc_shingles.starts[rows]
            lengths = lengths + width - 1
            valid = (lengths >= min_words) & (lengths <= words.lengths[rows])
            rows = rows[valid]
            starts = starts[valid]
            lengths = lengths[valid]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "row": batch["row"].take(rows),
                    "start": starts,
                    "whole": lengths == words.lengths[rows],
                    "words": gather_spans(
                        words.values, words.starts[rows] + starts, lengths
                    ).to_binary(),
                }
            )

    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    schema = (
        f"{_doc_id_ddl(docs)}, row bigint, start bigint, whole boolean, words binary"
    )
    return map_texts(texts, extract_passages, schema)


def _find_best_windows(
    passages: DataFrame,
    items: DataFrame,
    blocks: int,
    width: int,
    min_similarity: float,
    radius: int,
) -> DataFrame:
    """Find the best window per passage and item by pairing every item block with every passage shard."""

    def search(batches: Batches) -> Batches:
        block_batches, matcher = [], None
        for batch in batches:
            if passage_start := int(
                np.searchsorted(batch["role"].to_numpy(), _PASSAGE)
            ):
                block_batches.append(batch[:passage_start])
            for chunk in (
                iter_bounded_slices(batch["words"][passage_start:])
                if block_batches
                else ()
            ):
                matcher = matcher or _BlockMatcher(
                    combine_batches(block_batches), width, min_similarity, radius
                )
                yield matcher.leaks_in(batch[passage_start:][chunk])

    total_bytes = passages.selectExpr("coalesce(sum(length(words)), 1)").first()[0]
    num_shards = ceil(total_bytes / _PASSAGE_BYTES_PER_TASK)
    build_side = union_all(
        [
            items.selectExpr("block", "item_id", "item", "words", f"{_ITEM} AS role"),
            _compute_shingle_weights(items).withColumn("role", F.lit(_WEIGHT)),
        ]
    )
    replicated = union_all(
        [
            build_side.selectExpr(
                "*", f"explode(sequence(0, {num_shards - 1})) AS share"
            ),
            passages.selectExpr(
                "*",
                f"{_PASSAGE} AS role",
                f"pmod(xxhash64(row, start), {num_shards}) AS share",
                f"explode(sequence(0, {blocks - 1})) AS block",
            ),
        ]
    ).selectExpr("* EXCEPT (block, share)", f"share * {blocks} + block AS meeting")
    leak_ddl = "row bigint, item_id bigint, item bigint, first_word bigint, n_words bigint, similarity double"
    return map_groups(
        replicated,
        "meeting",
        search,
        f"{_doc_id_ddl(passages)}, {leak_ddl}",
        ["role"],
        blocks * num_shards,
    )


def _doc_id_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def _choose_window_size(num_bigrams: int, min_similarity: float) -> int:
    """Return the largest size class that fits in the part of an item a copy must retain.

    Sizes are odd to avoid ties in the SimHash bit votes.
    """
    size = 1
    while (
        next_size := max(size + 2, int(size * 1.2) | 1)
    ) <= min_similarity * num_bigrams:
        size = next_size
    return size


def _words(texts: pa.Array) -> RaggedArray:
    """Return each text's word hashes after full case folding. Invalid UTF-8 bytes are preserved."""
    casefolded = [
        text.decode(errors="surrogateescape")
        .casefold()
        .encode(errors="surrogateescape")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    return hash_words(
        RaggedArray.from_binary(pa.array(casefolded, pa.large_binary())),
        PUNCTUATION_TABLE,
    )


class _BlockMatcher:
    """Matches passages against one block of items, using their shingle weights and SimHash indexes."""

    def __init__(
        self, block: pa.RecordBatch, width: int, min_similarity: float, radius: int
    ) -> None:
        self._names, weights = (
            block.filter(block["role"].to_numpy() == role) for role in (_ITEM, _WEIGHT)
        )
        self._items = RaggedArray.from_binary(self._names["words"], np.uint64)
        self._weights = dict(
            zip(as_uint64(weights["shingle"]).tolist(), weights["weight"].to_pylist())
        )
        self._width = width
        self._min_similarity = min_similarity
        self._radius = radius

    def leaks_in(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best window per passage and item, if it meets the similarity threshold."""
        words = RaggedArray.from_binary(passages["words"], np.uint64)
        is_whole_text = passages["whole"].to_pylist()
        matches = []
        for passage, item, start, end in self._stretches(words):
            item_words = self._wording(item)
            if end - start >= len(item_words) or is_whole_text[passage]:
                similarities = self._sliding_similarities(
                    item_words, words.values[start:end]
                )
                best_start = start + int(
                    np.argmax(similarities >= similarities.max() - _FLOAT_TOLERANCE)
                )
                window = words.values[
                    best_start : min(best_start + len(item_words), end)
                ]
                if (
                    similarity := self._similarity(item_words, window)
                ) >= self._min_similarity:
                    matches.append(
                        (
                            passage,
                            item,
                            best_start - words.starts[passage],
                            len(window),
                            similarity,
                        )
                    )
        leaks = pa.RecordBatch.from_struct_array(pa.array(matches, _LEAK_TYPE))
        matched_passages = passages.take(leaks["passage"])
        matched_items = self._names.take(leaks["item"])
        return pa.record_batch(
            {
                **{name: matched_passages[name] for name in ("doc_id", "row")},
                **{name: matched_items[name] for name in ("item_id", "item")},
                "first_word": matched_passages["start"].to_numpy()
                + leaks["first_word"].to_numpy(),
                **{name: leaks[name] for name in ("n_words", "similarity")},
            }
        )

    def _wording(self, item: int) -> np.ndarray:
        return self._items.values[self._items.starts[item] : self._items.ends[item]]

    @cached_property
    def _classes(self) -> dict[int, tuple[HammingIndex, np.ndarray]]:
        """Map each window size to its Hamming index and the item of each indexed fingerprint."""
        windows: dict[int, list] = {}
        for item in range(len(self._items)):
            bigrams = hash_ngrams(self._wording(item), 2)
            for size, _, hashes in window_simhashes(
                bigrams, [_choose_window_size(len(bigrams), self._min_similarity)]
            ):
                hashes = np.unique(hashes)
                windows.setdefault(size, []).append(
                    (hashes, np.full(len(hashes), item))
                )
        columns = {
            size: map(np.concatenate, zip(*entries))
            for size, entries in windows.items()
        }
        return {
            size: (HammingIndex(hashes, self._radius), items)
            for size, (hashes, items) in columns.items()
        }

    def _candidates(self, words: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Return (passage, item, position in ``words``) per window within the radius, sorted by item and position."""
        packed_hits = [np.zeros(0, np.int64)]
        for size, offset, hashes in window_simhashes(
            hash_ngrams(words.values, 2), self._classes
        ):
            positions = offset + np.arange(len(hashes))
            in_bounds = positions + size < words.ends[words.owner_of(positions)]
            index, items = self._classes[size]
            probes, entries = index.within_radius(hashes[in_bounds])
            packed_hits.append(
                np.unique(items[entries] << 32 | positions[in_bounds][probes])
            )
        items, positions = np.divmod(np.sort(np.concatenate(packed_hits)), 2**32)
        return zip(
            words.owner_of(positions).tolist(), items.tolist(), positions.tolist()
        )

    def _stretches(self, words: RaggedArray) -> list[list[int]]:
        """Merge the overlapping windows around candidates into [passage, item, start, end] spans."""
        spans: list[list[int]] = []
        for passage, item, position in self._candidates(words):
            size = len(self._wording(item))
            start = max(words.starts[passage], position - size)
            end = min(words.ends[passage], position + 2 * size)
            if spans and spans[-1][:2] == [passage, item] and start <= spans[-1][3]:
                spans[-1][3] = end
            else:
                spans.append([passage, item, start, end])
        return spans

    def _sliding_similarities(
        self, item_words: np.ndarray, span_words: np.ndarray
    ) -> np.ndarray:
        """Return the similarity of every window of ``span_words``, subject to prefix-sum rounding error."""
        item_shingles = np.sort(hash_ngrams(item_words, self._width))
        span_shingles = hash_ngrams(span_words, self._width)
        window_size = min(len(item_shingles), len(span_shingles))
        weights = self._weights_of(span_shingles)
        order = np.argsort(span_shingles, kind="stable")
        sorted_span = span_shingles[order]
        # Multiset intersection: if the item has a shingle k times, only its first k occurrences in a window count.
        item_counts = np.searchsorted(
            item_shingles, sorted_span, side="right"
        ) - np.searchsorted(item_shingles, sorted_span)
        prev_rank = np.arange(len(sorted_span)) - item_counts
        kth_prev_pos = np.where(
            prev_rank >= np.searchsorted(sorted_span, sorted_span),
            order[np.maximum(prev_rank, 0)],
            -1,
        )
        added_weights = np.bincount(
            np.maximum(kth_prev_pos, order - window_size) + 1,
            weights[order],
            len(span_shingles),
        )
        prefix_sums = np.append(0, np.cumsum(weights))
        overlap = (
            np.cumsum(added_weights)[: len(prefix_sums) - window_size]
            - prefix_sums[:-window_size]
        )
        return overlap / (
            self._weights_of(item_shingles).sum()
            + prefix_sums[window_size:]
            - prefix_sums[:-window_size]
            - overlap
        )

    def _weights_of(self, shingle_hashes: np.ndarray) -> np.ndarray:
        return np.array(
            [self._weights.get(shingle, 1.0) for shingle in shingle_hashes.tolist()]
        )

    def _similarity(self, item_words: np.ndarray, window: np.ndarray) -> float:
        item_counts, window_counts = (
            Counter(hash_ngrams(words, self._width).tolist())
            for words in (item_words, window)
        )
        overlap = self._weight(item_counts & window_counts)
        return overlap / (
            self._weight(item_counts) + self._weight(window_counts) - overlap
        )

    def _weight(self, counts: Counter) -> float:
        return sum(
            count * self._weights.get(shingle, 1.0) for shingle, count in counts.items()
        )
