"""Deduplicate substrings with suffix arrays (Lee et al., ACL 2022) over size-bounded shards.

A *window* is a substring of ``length`` bytes. A whole corpus is too large to suffix-sort on one
machine, so the windows are first partitioned such that identical ones land in the same shard:

1. A window's *anchor* is its minimizer: the substring of about a third of its length with the
   smallest hash. Adjacent windows usually share an anchor. If an anchor occurs only once in the
   corpus, its windows cannot be duplicates and are skipped.
2. Each remaining anchor is assigned an *owner*, one of the document blocks that contain it, as its
   partition key. All anchors of a copied passage have the same owner, so the passage is shuffled
   in one piece.
3. Each shard builds a suffix array. Adjacent suffixes with a common prefix of ``length`` bytes are
   identical windows, and all but the first occurrence are removed. Hashes are used only for
   partitioning; matches are decided by comparing bytes.

A skewed owner with too many copies for one shard is salted across several. The windows that those
shards retain are processed again, with whole windows as anchors, until every owner fits in a shard.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray, gather_spans, run_start_mask
from leadmill.llm.counting import find_duplicates_with_min_holder
from leadmill.llm.hashing import sliding_hashes, find_word_spans
from leadmill.llm.suffix_array import build_lcp_array, build_suffix_array
from leadmill.llm.tasks import (
    Batches,
    combine_batches,
    map_groups,
    map_texts,
    materialize_result,
)
from leadmill.operators.relational import union_all
from leadmill.scratch import materialize, materialize_with_cleanup

SHARD_BYTES = 2**20

_DOCUMENT_KEYS = ["rank", "text_hash"]
_PASSAGE_KEYS = [*_DOCUMENT_KEYS, "start"]
_PASSAGE_SCHEMA = "rank bigint, text_hash bigint, start bigint"


def mark_repeated_spans(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed``, the maximal repeated byte spans (``start``, ``end``), and ``kept``, the remaining bytes.

    A byte of the UTF-8 ``text`` is removed if it lies in a window of ``length`` bytes that also
    occurs earlier: in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Matches may overlap, never cross document boundaries, and are evaluated on the original input.

    Null text is treated as empty. Null IDs sort last, and different texts with the same ID are
    ordered by hash. Rows with the same ID and text count as one document and all receive its result.
    Existing ``removed`` or ``kept`` columns are replaced. Empty input returns no rows. A very long
    text is processed without chunking and can use up to about 100 times its size in memory.
    """
    marked = _with_removed_spans(docs.drop("removed", "kept"), length, shard_bytes)
    return marked.selectExpr(
        "row.*", "removed", f"binary({_remaining_bytes_sql('{}')}) AS kept"
    )


def remove_repeated_spans(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by ``mark_repeated_spans`` from ``text``, dropping fully duplicated rows.

    The text stays valid UTF-8: a character is kept if its first byte is. Rows with no repeated
    spans, including null and empty texts, are unchanged, as are all other columns.
    """
    boundary_template = "({0} + length(regexp_extract(hex(substring(bytes, {0} + 1, 3)), '^([89AB].)*', 0)) div 2)"
    deduplicated_text = F.expr(
        f"IF(size(removed) = 0, row.text, {_remaining_bytes_sql(boundary_template)})"
    )
    rows = _with_removed_spans(docs, length, shard_bytes).filter(
        "NOT exists(removed, span -> span.end - span.start = length(bytes))"
    )
    return rows.select(
        F.col("row").withField("text", deduplicated_text).alias("row")
    ).select("row.*")


def _remaining_bytes_sql(boundary_template: str) -> str:
    """Build SQL to concatenate the bytes outside ``removed``, applying ``boundary_template`` to each offset."""
    start = boundary_template.format("int(after)")
    end = boundary_template.format("int(before)")
    gap_bounds = (
        "concat(array(0L), removed.end), concat(removed.start, array(length(bytes)))"
    )
    segment = f"string(substring(bytes, int({start}) + 1, int({end} - {start})))"
    return f"concat_ws('', zip_with({gap_bounds}, (after, before) -> {segment}))"


def _with_removed_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    if not 0 < 8 * length <= shard_bytes:
        raise ValueError(
            "length must be positive, and a shard must hold at least eight windows."
        )
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.expr(f"coalesce(bigint(doc_id), {2**63 - 1}L) AS rank"),
        F.xxhash64("text").alias("text_hash"),
    )
    text_bytes_sql = "binary(coalesce(row.text, ''))"
    passages = keyed.selectExpr(
        *_DOCUMENT_KEYS, "0L AS start", f"{text_bytes_sql} AS text"
    )
    spans = materialize_result(
        docs.sparkSession,
        lambda: _merge_spans(_find_repeated_spans(passages, length, shard_bytes)),
        "spans",
    )
    return keyed.join(spans.hint("shuffle_hash"), _DOCUMENT_KEYS, "left").selectExpr(
        "row", f"{text_bytes_sql} AS bytes", "coalesce(removed, array()) AS removed"
    )


def _find_repeated_spans(
    passages: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return document spans, possibly overlapping, that together cover all repeated windows."""
    spark, span_dfs, anchor_bytes = passages.sparkSession, [], max(1, length * 8 // 25)
    while True:
        routed = materialize_with_cleanup(
            spark,
            lambda: _route_passages(passages, length, anchor_bytes, shard_bytes),
            "routed",
        )
        loads = materialize(
            routed.groupBy("owner").agg((F.sum("size") / shard_bytes).alias("load")),
            "loads",
        )
        total_load, max_load = loads.selectExpr(
            "coalesce(sum(load), 0)", "coalesce(max(load), 0)"
        ).first()
        shards = max(1, ceil(total_load))
        skewed_owners = loads.filter("load > 1").selectExpr(
            "owner", "ceil(load) AS parts"
        )
        salted_key = F.xxhash64("owner", F.pmod(F.xxhash64(*_PASSAGE_KEYS), "parts"))
        sharded = (
            routed.join(skewed_owners, "owner", "left")
            if max_load > 1
            else routed.withColumn("parts", F.lit(1))
        )
        sharded = sharded.select(
            *_PASSAGE_KEYS,
            "text",
            F.expr("coalesce(parts > 1, false) AS in_part"),
            F.when(F.col("parts") > 1, salted_key)
            .otherwise(F.pmod("owner", F.lit(shards)))
            .alias("shard"),
        )
        shard_spans = materialize(_judge_shards(sharded, length, shards), "judged")
        span_dfs.append(shard_spans.filter("text IS NULL").drop("text"))
        if max_load <= 1:
            return union_all(span_dfs)
        passages, anchor_bytes = (
            shard_spans.filter("text IS NOT NULL").drop("end"),
            length,
        )


def _route_passages(
    passages: DataFrame, length: int, anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the parts of ``passages`` whose anchors occur more than once, each with its ``owner``."""

    def find_anchors(batches: Batches) -> Batches:
        for batch in batches:
            anchors, spans = _compute_anchors(
                RaggedArray.from_binary(batch["text"]), length, anchor_bytes
            )
            yield batch.select(_PASSAGE_KEYS).append_column(
                "anchors", anchors
            ).append_column("spans", spans)

    def extract_parts(batches: Batches) -> Batches:
        return (
            _extract_parts_by_owner(batch, length, shard_bytes // 16)
            for batch in batches
        )

    anchored = map_texts(
        passages,
        find_anchors,
        f"{_PASSAGE_SCHEMA}, anchors array<bigint>, spans array<bigint>",
    )
    anchored = materialize(
        anchored.withColumn("row", F.monotonically_increasing_id()), "anchors"
    )
    # Keep owner blocks small so that their distinct windows, even stored separately, fill only part of a shard.
    block_index_sql = (
        f"(start + shiftright(span, 32)) div {shard_bytes // (4 * length)}"
    )
    occurrences = anchored.selectExpr(
        "row",
        *_PASSAGE_KEYS,
        "inline(arrays_zip(anchors, spans)) AS (fingerprint, span)",
    ).selectExpr(
        "row",
        "span",
        "fingerprint",
        f"xxhash64(rank, text_hash, {block_index_sql}) AS holder",
    )
    marks = (
        find_duplicates_with_min_holder(occurrences)
        .groupBy("row")
        .agg(F.expr("collect_list(struct(span, least)) AS marks"))
    )
    marks = (
        anchored.select("row", *_PASSAGE_KEYS)
        .join(marks, "row")
        .drop("row")
        .dropDuplicates(_PASSAGE_KEYS)
    )
    marked = passages.join(
        materialize(marks, "marks").hint("shuffle_hash"), _PASSAGE_KEYS
    )
    return map_texts(
        marked,
        extract_parts,
        f"{_PASSAGE_SCHEMA}, owner bigint, size bigint, text binary",
    )


def _compute_anchors(
    texts: RaggedArray, length: int, anchor_bytes: int
) -> tuple[pa.Array, pa.Array]:
    """Return each text's anchors and the span of windows sharing each one, packed as ``start << 32 | end``.

    A span also ends when its anchor slides out of the window and an identical anchor replaces it,
    so two identical windows are never in the same span.
    """
    hashes = sliding_hashes(texts.values, anchor_bytes)
    min_hashes = hashes
    covered = 1
    hashes_per_window = length - anchor_bytes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    is_span_start = run_start_mask(min_hashes)
    is_span_start[1:] |= (hashes[: len(min_hashes)] == min_hashes)[:-1]
    window_counts = texts.lengths - length + 1
    is_span_start[texts.starts[window_counts > 0]] = True
    positions = np.flatnonzero(is_span_start)
    rows = texts.owner_of(positions)
    starts = positions - texts.starts[rows]
    ends = np.minimum(
        starts + np.diff(positions, append=len(min_hashes)), window_counts[rows]
    )
    valid = starts < ends
    anchors = RaggedArray(
        min_hashes[positions[valid]].view(np.int64),
        np.searchsorted(positions[valid], texts.offsets),
    )
    return anchors.to_lists(), anchors.holding((starts << 32 | ends)[valid]).to_lists()


def _extract_parts_by_owner(
    passages: pa.RecordBatch, length: int, max_part_bytes: int
) -> pa.RecordBatch:
    """Merge adjacent marked spans with the same owner, up to about ``max_part_bytes``, and extract their bytes."""
    rows = pc.list_parent_indices(passages["marks"]).to_numpy()
    marks = passages["marks"].flatten()
    spans, owners = (column.to_numpy() for column in marks.flatten())
    order = np.lexsort((spans, rows))
    rows = rows[order]
    owners = owners[order]
    span_starts = spans[order] >> 32
    span_ends = spans[order] & 0xFFFFFFFF
    is_part_start = run_start_mask(rows, owners, span_starts // max(max_part_bytes, 1))
    is_part_start[1:] |= span_starts[1:] != span_ends[:-1]
    rows = rows[is_part_start]
    starts = span_starts[is_part_start]
    sizes = span_ends[np.roll(is_part_start, -1)] - starts + length - 1
    texts = RaggedArray.from_binary(passages["text"])
    part_keys = passages.select(_PASSAGE_KEYS).take(rows)
    return pa.record_batch(
        {
            **{name: part_keys[name] for name in _DOCUMENT_KEYS},
            "start": part_keys["start"].to_numpy() + starts,
            "owner": owners[is_part_start],
            "size": sizes,
            "text": gather_spans(
                texts.values, texts.starts[rows] + starts, sizes
            ).to_binary(),
        }
    )


def _judge_shards(dealt: DataFrame, length: int, shards: int) -> DataFrame:
    """Return the repeated spans in each shard, with null ``text``.

    Shards of a salted owner also return their first-occurrence spans, with ``text``, for the next pass.
    """

    def deduplicate_shard(batches: Batches) -> Batches:
        shard = combine_batches(
            batch.filter(_passage_start_mask(batch)) for batch in batches
        )
        shard = shard.filter(_passage_start_mask(shard))
        texts = RaggedArray.from_binary(shard["text"])
        is_first, is_repeated = _mark_first_and_repeated_windows(texts, length)
        yield _build_span_batch(shard, texts, is_repeated, length, with_text=False)
        if shard["in_part"][0].as_py():
            yield _build_span_batch(shard, texts, is_first, length, with_text=True)

    return map_groups(
        dealt,
        "shard",
        deduplicate_shard,
        f"{_PASSAGE_SCHEMA}, end bigint, text binary",
        _PASSAGE_KEYS,
        shards,
    )


def _passage_start_mask(passages: pa.RecordBatch) -> np.ndarray:
    return run_start_mask(*(passages[name].to_numpy() for name in _PASSAGE_KEYS))


def _mark_first_and_repeated_windows(
    texts: RaggedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two per-byte masks: the starts of first-occurrence windows and of repeated windows."""
    suffixes = build_suffix_array(texts.values, length)
    group_ids = np.cumsum(build_lcp_array(texts.values, suffixes, length) < length)
    is_window = np.ones(len(suffixes), bool)
    is_window[(texts.ends[:, None] - np.arange(1, length)).ravel()] = False
    valid = is_window[suffixes]
    is_first = np.zeros(len(suffixes), bool)
    is_first[
        np.minimum.reduceat(
            suffixes[valid], np.flatnonzero(run_start_mask(group_ids[valid]))
        )
    ] = True
    return is_first, is_window & ~is_first


def _build_span_batch(
    shard: pa.RecordBatch,
    texts: RaggedArray,
    window_mask: np.ndarray,
    length: int,
    with_text: bool,
) -> pa.RecordBatch:
    offsets, counts = find_word_spans(texts, window_mask)
    rows = texts.owner_of(offsets)
    sizes = counts + length - 1
    starts = shard["start"].to_numpy()[rows] + offsets - texts.starts[rows]
    return pa.record_batch(
        {
            **{name: shard[name].take(rows) for name in _DOCUMENT_KEYS},
            "start": starts,
            "end": starts + sizes,
            "text": (
                gather_spans(texts.values, offsets, sizes).to_binary()
                if with_text
                else pa.nulls(len(offsets), pa.binary())
            ),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``removed`` array per document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("apart").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )
