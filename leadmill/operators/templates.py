"""Blocking signatures for templated keys, such as "customer account 48213907".

These keys differ in too few positions to be split into ``budget + 1`` selective segments. They are
joined on subsequences of their variable part instead.

Two matching keys have a common subsequence that omits at most ``max_deletions`` characters of each
key. Skip the first ``skip`` characters of that subsequence and take the next ``taken``. In either
key, these fall within the window of ``taken + max_deletions`` characters that starts at ``skip``.
If every key is indexed by each subsequence of length ``taken`` in its window, any two matching keys
therefore share a bucket. This holds for any window. It also holds after removing the characters that
occur only in the template (``filler``) from both keys, which makes separate variable parts contiguous.

The filler and window can therefore be chosen from a sample of a bucket without losing any matches,
even for keys that do not follow the template. The window widens as the bucket grows, to keep chance
collisions rare.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.relational import first_per_group, union_all

# Maximum number of characters that a match may delete from the index key and from the probe key.
INDEX_DELETIONS = "shiftright(budget - growth, 1)"
PROBE_DELETIONS = "shiftright(budget + growth, 1)"

# A position is part of the template if at least this fraction of keys have the same character there.
_FIXED_POSITION_RATIO = 0.75

_MOST_BUDGET = 16
_MOST_TAKEN = 16
_MOST_SIGNATURES = 4096

# Cost of one comparison, in rows. Keys with the same template often pass the cheap filters.
COMPARISON_COST = 4

_GROUP_COLUMNS = ("size", "budget", "growth", "template", "filler", "skip", "taken")
_VARYING_PART = "rpad(translate(key, filler, ''), length(key))"


def compute_position_entropy(sample: DataFrame, text_expr: str) -> DataFrame:
    """Compute the collision entropy per ``bucket`` and position (``place``) in ``text_expr``.

    This is the negative log of the probability that two keys have the same character there.
    """
    entropy_expr = (
        "greatest(2 * ln(sum(keys)) - ln(sum(keys * keys)), 1e-6) AS information"
    )
    return (
        _letter_counts(sample, text_expr)
        .groupBy("bucket", "budget", "place")
        .agg(F.expr(entropy_expr))
    )


def infer_templates(sample: DataFrame) -> DataFrame:
    """Return each ``bucket`` with its ``template`` hash and template-only characters (``filler``)."""
    position_stats = (
        _letter_counts(sample, "key")
        .groupBy("bucket", "place")
        .agg(
            F.expr("max_by(letter, keys) AS usual"),
            F.expr(f"max(keys) >= {_FIXED_POSITION_RATIO} * sum(keys) AS fixed"),
            F.expr("collect_list(letter) FILTER (WHERE keys > 2) AS recurring"),
        )
    )
    bucket_stats = position_stats.groupBy("bucket").agg(
        F.expr(
            "sort_array(collect_list(struct(place, usual)) FILTER (WHERE fixed)) AS shared"
        ),
        F.expr("flatten(collect_list(recurring) FILTER (WHERE NOT fixed)) AS varying"),
    )
    filler_expr = (
        "array_join(sort_array(array_except(shared.usual, varying)), '') AS filler"
    )
    return bucket_stats.selectExpr(
        "bucket", "xxhash64(shared) AS template", filler_expr
    )


def choose_windows(
    bucket_counts: DataFrame, sample: DataFrame, templates: DataFrame
) -> DataFrame:
    """Add the template, the cheapest window and its estimated ``cost`` to ``bucket_counts``.

    ``bucket_counts`` has the number of index keys (``held``) and probe keys (``asking``) per ``bucket``
    and ``growth``. The cost covers both rows and comparisons. With few probe keys, the cheapest
    option is the empty window, which compares all pairs.
    """
    eligible_sample = sample.filter(f"budget <= {_MOST_BUDGET}").join(
        templates, "bucket"
    )
    entropy_profiles = (
        compute_position_entropy(eligible_sample, _VARYING_PART)
        .groupBy("bucket")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, information))).information AS profile"
            )
        )
    )
    lowest_entropies = f"slice(sort_array(slice(profile, skip + 1, taken + {INDEX_DELETIONS})), 1, taken)"
    windows = (
        bucket_counts.join(entropy_profiles, "bucket")
        .withColumn("taken", F.expr(f"explode(sequence(1, {_MOST_TAKEN}))"))
        .selectExpr(
            "*",
            f"{_count_combinations(INDEX_DELETIONS)} AS filed",
            f"{_count_combinations(PROBE_DELETIONS)} AS sought",
        )
        .filter(
            f"greatest(filed, sought) <= {_MOST_SIGNATURES} AND taken + {INDEX_DELETIONS} <= size(profile)"
        )
        .withColumn(
            "skip",
            F.expr(f"explode(sequence(0, size(profile) - taken - {INDEX_DELETIONS}))"),
        )
        .withColumn(
            "chance",
            F.expr(
                f"exp(aggregate({lowest_entropies}, 0D, (total, more) -> total - more))"
            ),
        )
        .selectExpr(
            *bucket_counts.columns,
            "skip",
            "taken",
            f"held * filed + asking * sought * (1 + {COMPARISON_COST} * held * filed * chance) AS cost",
        )
    )
    all_pairs_cost = f"held + asking * (1D + {COMPARISON_COST} * held) AS cost"
    empty_windows = bucket_counts.selectExpr(
        "*", "0 AS skip", "0 AS taken", all_pairs_cost
    )
    cheapest = first_per_group(
        union_all([windows, empty_windows]),
        ["bucket", "growth"],
        ["cost", "skip", "taken"],
    )
    return cheapest.join(templates, "bucket", "left").withColumns(
        {
            "template": F.coalesce("template", "bucket"),
            "filler": F.coalesce("filler", F.lit("")),
        }
    )


def bucket_by_subsequences(
    entries: DataFrame, max_deletions: str, num_partitions: int
) -> DataFrame:
    """Assign each entry to one bucket per subsequence signature.

    ``entries`` must include their bucket's window columns. Every segment of a template produces a
    skewed bucket with the same keys. Those buckets share a template and window, so they are merged here.
    """
    single_deletions = (
        "transform(sequence(1, length(text)), at -> overlay(text, '', at, 1))"
    )
    subsequences = f"""IF(taken = 0, array(''), aggregate(
        array_repeat(0, {max_deletions}),
        array(substr({_VARYING_PART}, skip + 1, taken + {max_deletions})),
        (texts, _) -> array_distinct(flatten(transform(texts, text -> {single_deletions})))))"""
    bucket = F.xxhash64(*_GROUP_COLUMNS, "signature").alias("bucket")
    return (
        entries.select("key", "mask", *_GROUP_COLUMNS)
        .repartition(num_partitions, "key")
        .distinct()
        .withColumn("signature", F.explode(F.expr(subsequences)))
        .select(
            "key",
            "mask",
            "size",
            "budget",
            "growth",
            bucket,
            F.col("key").alias("rest"),
        )
    )


def _letter_counts(sample: DataFrame, text_expr: str) -> DataFrame:
    chars = sample.selectExpr(
        "bucket", "budget", f"posexplode(split({text_expr}, '')) AS (place, letter)"
    )
    return chars.groupBy(chars.columns).agg(F.expr("double(count(*)) AS keys"))


def _count_combinations(max_deletions: str) -> str:
    """Build a SQL expression for the number of ways to delete ``max_deletions`` characters from a window."""
    return f"aggregate(sequence(1, taken), 1D, (ways, step) -> ways * ({max_deletions} + step) / step)"
