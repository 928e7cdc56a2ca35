"""Blocking for fuzzy joins: assigns keys to buckets so that every matching pair shares a bucket.

Two keys of given lengths match when at most ``budget`` insertions and deletions turn one into the
other. If the *indexed* key is split into ``budget + 1`` segments, some segment ``i`` is unchanged and
has exactly ``i`` edits before it. The *probing* key therefore contains that segment at one of a few
known offsets, and an equi-join on the segment finds every match. This adapts Pass-Join (Li, Deng,
Wang and Feng, PVLDB 2011) to an edit distance without substitutions.

A common segment, such as the suffix of "staffing", occurs in a fixed fraction of all names, so the
work in its bucket would grow quadratically. Such a skewed bucket is split recursively on the rest of
its keys, this time at the positions where they differ. Keys such as "customer 000001234" differ in too
few positions for that, and are joined on signatures from ``templates``. Each bucket uses the strategy
with the lower estimated cost, and is salted if it remains skewed. No candidate is ever dropped.

The index and the probes are DataFrames with these columns:

- ``key``, ``mask``: the full key and its ``letter_mask``
- ``size``, ``budget``: the indexed key's length and the maximum number of edits in a match
- ``growth`` (probes only): the probing key's length minus the indexed key's length
- ``bucket``: a hash of the length, the budget and the segments extracted so far
- ``rest``: the text left to split: either the key without those segments or the full key, consistently
  on both sides
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.functions.similarity import letter_mask
from leadmill.operators import templates
from leadmill.operators.relational import union_all
from leadmill.parallel import run_concurrently
from leadmill.scratch import materialize

# Each skewed bucket is a 16-byte row, so up to this many are safe to broadcast.
_MAX_BROADCAST_BUCKETS = 1_000_000

_SPLIT_SAMPLE_SIZE = 128

# A key's stored signatures grow quadratically with its budget, so oversized keys are only split on demand.
_MAX_SIGNATURE_BUDGET = 24

_PROBES_PER_KEY = "pow(budget / 2 + 1, 2)"


@dataclass(frozen=True)
class BlockingConfig:
    """Performance settings for candidate generation. None of them affects the result.

    Attributes:
        rare_length: Keys are compared without splitting if at most this many have their length.
        broadcast_bytes: Probes guaranteed to fit in this size are broadcast, which avoids shuffling
            the index.
        crowded_bucket: A bucket with more indexed keys than this is treated as skewed and split.
        sample_step: Bucket sizes are estimated by sampling one in this many keys.
        recuts: Maximum number of times a skewed bucket is split again before it is salted.
        shuffle_bytes: If the segments of either side could exceed this size, only whole keys are
            shuffled, and they are split within ``tiles``.
        tile_keys: Approximate maximum number of keys per side in a tile. Tiles of long keys hold fewer.
    """

    rare_length: int = 8
    broadcast_bytes: int = 64 * 2**20
    crowded_bucket: int = 1024
    sample_step: int = 32
    recuts: int = 3
    shuffle_bytes: int = 2**30
    tile_keys: int = 1_000_000


class KeySet(NamedTuple):
    """A DataFrame with a ``key`` column, and a histogram of its key lengths."""

    rows: DataFrame
    lengths: dict[int, int]


class Buckets(NamedTuple):
    index: DataFrame
    probes: DataFrame


def first_buckets(
    indexed: KeySet,
    probing: KeySet,
    threshold: int,
    blocking: BlockingConfig,
    one_way: bool,
) -> Buckets:
    """Build the initial buckets by splitting keys evenly. If ``one_way``, a key never probes shorter keys."""
    min_length, max_length = match_length_bounds(threshold)
    probing_lengths = _lengths_in_range(
        probing.lengths, min_length, "own" if one_way else max_length
    )
    indexed_lengths = _lengths_in_range(
        indexed.lengths, "own" if one_way else min_length, max_length
    )

    budgets = f"transform({probing_lengths}, other -> {_edit_budget('own + other', threshold)})"
    index = _add_letter_masks(indexed.rows).selectExpr(
        "key", "mask", "own AS size", f"explode(array_distinct({budgets})) AS budget"
    )
    probes = _build_probes(probing.rows, indexed_lengths, threshold)
    rare_lengths = [
        length
        for length, num_keys in indexed.lengths.items()
        if num_keys <= blocking.rare_length
    ]
    return Buckets(
        _extract_segments(_split_evenly(index, rare_lengths)),
        _extract_segments(_expand_probe_shifts(_split_evenly(probes, rare_lengths))),
    )


def sign_keys(keys: DataFrame, threshold: int) -> DataFrame:
    """Return each non-empty ``key`` with its ``size``, ``mask`` and ``signatures``, ready to be stored.

    The signatures are the key's buckets for every budget that a match of any length may need, at this
    ``threshold`` or a stricter one. They are null for oversized keys.
    """
    start = "piece * size div (budget + 1)"
    end = "(piece + 1) * size div (budget + 1)"
    bucket = f"xxhash64(xxhash64(size, budget), piece, substr(key, int({start}) + 1, int({end} - {start})))"
    segments = f"transform(sequence(0, budget), piece -> named_struct('budget', budget, 'bucket', {bucket}))"
    max_budget = f"int(greatest(2 * size * {100 - threshold}L div {threshold}, 1))"
    signatures = f"flatten(transform(sequence(1, {max_budget}), budget -> {segments}))"
    return (
        keys.filter("key <> ''")
        .withColumns({"size": F.length("key"), "mask": letter_mask("key")})
        .withColumn(
            "signatures",
            F.expr(
                f"CASE WHEN {max_budget} <= {_MAX_SIGNATURE_BUDGET} THEN {signatures} END"
            ),
        )
    )


def get_signature_buckets(
    signed_keys: DataFrame, probing: DataFrame, threshold: int
) -> Buckets:
    """Return the index precomputed by ``sign_keys``, with probes for every possible match length."""
    index = signed_keys.selectExpr(
        "key", "mask", "size", "key AS rest", "inline(signatures)"
    )
    probes = _build_probes(
        probing, f"sequence({', '.join(match_length_bounds(threshold))})", threshold
    )
    return Buckets(
        index,
        _extract_segments(_expand_probe_shifts(_split_evenly(probes, []))).withColumn(
            "rest", F.col("key")
        ),
    )


def estimate_max_probe_bytes(lengths: dict[int, int], threshold: int) -> float:
    """Return an upper bound on the size in bytes of the probes for keys with these ``lengths``."""

    def bytes_per_key(length: int) -> float:
        num_lengths = (
            length * ((200 - threshold) / threshold - threshold / (200 - threshold)) + 1
        )
        budget = 2 * length * (100 - threshold) // threshold
        num_positions = (budget / 2 + 1) ** 2
        return num_lengths * num_positions * (64 + 4 * length)

    return sum(num_keys * bytes_per_key(length) for length, num_keys in lengths.items())


def has_skewed_buckets(
    keys: DataFrame, threshold: int, blocking: BlockingConfig
) -> bool:
    """Return whether any bucket is skewed when ``keys`` are split to match keys of the same length."""
    sampled = _sample_keys(keys, blocking).selectExpr("key", "length(key) AS size")
    segments = _split_evenly(
        sampled.withColumn("budget", F.expr(_edit_budget("2 * size", threshold))), []
    )
    buckets = segments.selectExpr(
        "xxhash64(bucket, piece, substr(key, start + 1, width)) AS bucket"
    )
    return not _find_skewed_buckets(buckets, blocking).isEmpty()


def _sample_keys(keys: DataFrame, blocking: BlockingConfig) -> DataFrame:
    return keys.filter(f"pmod(xxhash64(key, 'sample'), {blocking.sample_step}) = 0")


def _find_skewed_buckets(sample: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Return each skewed ``bucket`` with its estimated key count as ``members``."""
    sizes = sample.groupBy("bucket").agg(
        F.expr(f"count(*) * {blocking.sample_step} AS members")
    )
    return sizes.filter(f"members > {blocking.crowded_bucket}")


def split_skewed_buckets(
    buckets: Buckets, blocking: BlockingConfig, tasks: int
) -> Buckets:
    """Replace each skewed bucket with smaller ones that produce the same matches.

    Sampling only determines which buckets are split, and does not affect the result.
    """
    skewed_sizes = materialize(
        _find_skewed_buckets(_sample_keys(buckets.index, blocking), blocking), "crowded"
    )
    num_skewed = skewed_sizes.count()
    if not num_skewed:
        return buckets

    skewed_sizes = skewed_sizes.hint(
        "broadcast" if num_skewed <= _MAX_BROADCAST_BUCKETS else "merge"
    )
    parts = [
        Buckets(*(side.join(skewed_sizes, "bucket", "left_anti") for side in buckets))
    ]
    spark = skewed_sizes.sparkSession
    jobs = (
        partial(materialize, side.join(skewed_sizes, "bucket"), "crowd")
        for side in buckets
    )
    skewed = Buckets(*run_concurrently(spark, *jobs))
    if blocking.recuts:
        resplit, templated = _refine_buckets(skewed, tasks)
        parts += run_concurrently(
            spark,
            lambda: split_skewed_buckets(
                resplit, replace(blocking, recuts=blocking.recuts - 1), tasks
            ),
            lambda: split_skewed_buckets(templated, replace(blocking, recuts=0), tasks),
        )
    else:
        parts.append(
            _salt_buckets(
                *(side.repartition(tasks, "key") for side in skewed), blocking
            )
        )
    return Buckets(*map(union_all, zip(*parts)))


def _refine_buckets(skewed: Buckets, tasks: int) -> tuple[Buckets, Buckets]:
    """Split skewed buckets again where that is cheaper, and re-bucket the rest by template signature."""
    sample = skewed.index.filter(
        f"pmod(xxhash64(key, 'cuts'), members) < {_SPLIT_SAMPLE_SIZE}"
    )
    probe_counts = skewed.probes.groupBy(
        "bucket", "budget", "growth", F.col("members").alias("held")
    ).agg(F.count("*").alias("asking"))

    def choose_windows() -> DataFrame:
        bucket_templates = materialize(templates.infer_templates(sample), "templates")
        return materialize(
            templates.choose_windows(probe_counts, sample, bucket_templates), "windows"
        )

    splits, windows = run_concurrently(
        sample.sparkSession,
        lambda: materialize(_split_by_entropy(sample), "cuts"),
        choose_windows,
    )
    probe_cost = f"1 + {templates.COMPARISON_COST} * held * chance"
    split_cost = (
        f"max(held * (budget + 1)) + sum(asking * {_PROBES_PER_KEY} * ({probe_cost}))"
    )
    buckets_to_split = materialize(
        windows.join(
            splits.groupBy("bucket").agg(F.avg("chance").alias("chance")), "bucket"
        )
        .groupBy("bucket")
        .agg(F.expr(f"{split_cost} < sum(cost) AS cheaper"))
        .filter("cheaper"),
        "cheaper-cut",
    )
    splits = splits.join(buckets_to_split, "bucket", "left_semi").drop("chance")
    windows = windows.join(buckets_to_split, "bucket", "left_anti").drop("budget")
    index, probes = (
        side.drop("members").join(splits, "bucket").repartition(tasks, "key")
        for side in skewed
    )
    template_index = skewed.index.join(windows, "bucket")
    template_probes = skewed.probes.join(windows, ["bucket", "growth"])
    return Buckets(
        _extract_segments(index), _extract_segments(_expand_probe_shifts(probes))
    ), Buckets(
        templates.bucket_by_subsequences(
            template_index, templates.INDEX_DELETIONS, tasks
        ).drop("growth"),
        templates.bucket_by_subsequences(
            template_probes, templates.PROBE_DELETIONS, tasks
        ),
    )


def match_length_bounds(threshold: int) -> tuple[str, str]:
    """Return SQL expressions for the minimum and maximum length that can match a key of length ``own``."""
    return (
        f"int(ceil(own * {threshold} / {200 - threshold}))",
        f"int(floor(own * {200 - threshold} / {threshold}))",
    )


def _build_probes(keys: DataFrame, target_lengths: str, threshold: int) -> DataFrame:
    """Return one probe row for each key and each of its ``target_lengths``."""
    budget = _edit_budget("own + size", threshold)
    exploded = _add_letter_masks(keys).selectExpr(
        "*", f"explode({target_lengths}) AS size"
    )
    return exploded.selectExpr(
        "key", "mask", "size", f"{budget} AS budget", "own - size AS growth"
    )


def _int_array(values: Iterable[int]) -> str:
    return f"CAST(array({', '.join(map(str, sorted(values)))}) AS array<int>)"


def _lengths_in_range(lengths: Iterable[int], low: str, high: str) -> str:
    """Return SQL for the ``lengths`` from ``low`` to ``high``, so that an oversized key generates few probes."""
    return f"array_intersect({_int_array(lengths)}, sequence({low}, {high}))"


def _edit_budget(summed_lengths: str, threshold: int) -> str:
    """Return SQL for the number of characters in two keys outside the shortest common subsequence a match needs."""
    return f"int({summed_lengths} - 2 * ceil(({summed_lengths}) * {threshold} / 200))"


def _add_letter_masks(keys: DataFrame) -> DataFrame:
    return keys.select(
        "key", letter_mask("key").alias("mask"), F.expr("length(key) AS own")
    )


def _split_evenly(entries: DataFrame, rare_lengths: list[int]) -> DataFrame:
    """Return one row per segment (``piece``, ``start``, ``width``). Rare lengths get a single empty segment."""
    is_rare = f"array_contains({_int_array(rare_lengths)}, size)"
    return (
        entries.selectExpr(
            "*",
            "xxhash64(size, budget) AS bucket",
            "key AS rest",
            f"if({is_rare}, 1, budget + 1) AS pieces",
            f"if({is_rare}, 0L, size) AS span",
        )
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .selectExpr(
            "* EXCEPT (pieces, span)",
            "int(piece * span div pieces) AS start",
            "int((piece + 1) * span div pieces - piece * span div pieces) AS width",
        )
    )


def _split_by_entropy(sample: DataFrame) -> DataFrame:
    """Return equal-entropy segments for each bucket in which they are expected to halve the comparisons.

    Any segmentation finds all matches, so a sample of each bucket is enough to choose one. The
    ``chance`` column is the probability that two keys agree on the segment.
    """
    bucket_window = Window.partitionBy("bucket")
    return (
        templates.compute_position_entropy(sample, "rest")
        .withColumns(
            {
                "total": F.sum("information").over(bucket_window),
                "running": F.sum("information").over(bucket_window.orderBy("place")),
                "pieces": F.expr("budget + 1"),
            }
        )
        .filter(f"total / pieces > ln(2 * {_PROBES_PER_KEY})")
        .withColumn(
            "piece", F.expr("int((running - information / 2) / total * pieces)")
        )
        .groupBy("bucket", "pieces", "piece")
        .agg(
            F.min("place").alias("start"),
            F.expr("int(count(*)) AS width"),
            F.expr("exp(-sum(information)) AS chance"),
        )
        .withColumn("filled", F.count("*").over(bucket_window))
        .filter("filled = pieces")
        .select("bucket", "piece", "start", "width", "chance")
    )


def _expand_probe_shifts(probes: DataFrame) -> DataFrame:
    """Explode each probe to every ``start`` offset allowed by the edits before and after its segment.

    The number of edits is fixed, so one more insertion means one fewer deletion, hence the step of two.
    """
    min_start = "start + greatest(-piece, growth - (budget - piece))"
    max_start = "start + least(piece, growth + (budget - piece))"
    return probes.selectExpr(
        "* EXCEPT (start)", f"explode(sequence({min_start}, {max_start}, 2)) AS start"
    )


def _extract_segments(entries: DataFrame) -> DataFrame:
    """Hash each row's segment into ``bucket`` and remove it from ``rest``."""
    return entries.selectExpr(
        "* EXCEPT (bucket, rest, piece, start, width)",
        "xxhash64(bucket, piece, substr(rest, start + 1, width)) AS bucket",
        "substr(rest, 1, start) || substr(rest, start + width + 1) AS rest",
    )


def _salt_buckets(
    index: DataFrame, probes: DataFrame, blocking: BlockingConfig
) -> Buckets:
    """Salt each bucket's indexed keys into sub-buckets of bounded size, and replicate its probes to all of them."""
    num_salts = f"ceil(members / {blocking.crowded_bucket})"
    salted_columns = (
        "* EXCEPT (bucket, members, share)",
        "xxhash64(bucket, share) AS bucket",
    )
    return Buckets(
        index.selectExpr("*", f"pmod(xxhash64(key), {num_salts}) AS share").selectExpr(
            *salted_columns
        ),
        probes.selectExpr(
            "*", f"explode(sequence(0, {num_salts} - 1)) AS share"
        ).selectExpr(*salted_columns),
    )
