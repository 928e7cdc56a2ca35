"""Entity resolution for employer names, trained on manually reviewed name pairs.

The rule-based similarity score compares characters in order. It misses "Seminary Brelvo" for
"Brelvo Seminary" and "Brelvo AI.io US" for "Brelvo", and it accepts "Brelvo Airlines 3" for
"Brelvo Airlines". This model aligns the words of the two names, tolerating typos, and builds features
from the unmatched words: the words themselves, their frequency, and whether one or both names have
any. A logistic regression then learns which differences, such as an added "HQ" or "Foundation",
still indicate the same company.
"""

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.names import company_key
from leadmill.functions.times import timestamp_literal
from leadmill.learning import models
from leadmill.operators.postings import filter_named_postings
from leadmill.operators.relational import skew_join, last_per, union_all
from leadmill.operators.similarity_join import similar_pairs
from leadmill.parallel import run_concurrently, repartition_if_small
from leadmill.scratch import materialize

# Just above 0.5, so a model trained without labels (which predicts 0.5) matches nothing.
MATCH_PROBABILITY_THRESHOLD = 0.51

_PAIR_KEYS = ("key_a", "key_b")

# Maximum words per blocking key, and maximum words in a name for its word subsets to be enumerated.
_ANCHOR_WORDS, _FEW_WORDS = 3, 8

# Fuzzy match of the words ``entry`` and ``other``: a small edit distance, or one is a prefix of the other.
_MIN_WORD_LENGTH_SQL = "least(length(entry.word), length(other.word))"
_SIMILAR_WORDS_SQL = f"""(levenshtein(entry.word, other.word, int(least({_MIN_WORD_LENGTH_SQL} div 3, 2))) >= 0
    OR {_MIN_WORD_LENGTH_SQL} > 3 AND (startswith(entry.word, other.word) OR startswith(other.word, entry.word)))"""

_FREQUENCY_BUCKET_SQL = "int(log2(entry.names))"


def predict_name_matches(
    postings: DataFrame,
    companies: DataFrame,
    reviews: DataFrame,
    train_before: datetime,
) -> DataFrame:
    """Return each candidate key pair, ``key_a`` < ``key_b``, with its match ``probability``.

    Candidates are the pairs in ``reviews``, which has the ``NAME_REVIEWS`` schema, plus any two posting
    or company keys that meet the similarity threshold or where one contains all the other's words. A
    pair's ``label`` is its latest non-null review result. Only labels from before ``train_before`` are
    used for training, so later ones serve as a holdout set.
    """
    spark = postings.sparkSession
    posting_keys = filter_named_postings(postings).select("name_key")
    keys = (
        posting_keys.union(companies.select("normalized_key"))
        .filter("name_key <> ''")
        .distinct()
    )
    labels, keys = run_concurrently(
        spark,
        lambda: materialize(_get_latest_labels(reviews), "judged"),
        lambda: materialize(keys, "keys"),
    )

    def match_by_words() -> tuple[DataFrame, DataFrame]:
        names = with_word_counts(
            keys.union(labels.selectExpr("explode(array(key_a, key_b))")).distinct()
        )
        return names, find_containment_pairs(names.join(keys, "name_key", "left_semi"))

    (names, containment_pairs), fuzzy_pairs = run_concurrently(
        spark, match_by_words, lambda: similar_pairs(keys)
    )
    candidates = union_all(
        df.select(*_PAIR_KEYS) for df in (containment_pairs, fuzzy_pairs, labels)
    ).distinct()
    pairs = repartition_if_small(
        materialize(candidates.join(labels, list(_PAIR_KEYS), "left"), "pairs")
    )
    split = models.split_by_time(
        "label", "reviewed_at", timestamp_literal(train_before)
    )
    examples = _with_difference_tokens(pairs, names).select(
        *_PAIR_KEYS, "label", split.alias("data_split"), "tokens"
    )
    dataset = models.hash_tokens(materialize(examples, "examples"))
    scored = models.with_probability(
        dataset, models.fit_logistic_regression(dataset), "probability"
    )
    return scored.drop("tokens", "features").withColumn(
        "is_match", F.col("probability") >= MATCH_PROBABILITY_THRESHOLD
    )


def with_word_counts(keys: DataFrame) -> DataFrame:
    """Materialize each distinct ``name_key`` with its ``words``, sorted by ascending frequency (``names``)."""
    key_words = keys.selectExpr(
        "name_key", f"explode(array_distinct({_words('name_key')})) AS word"
    )
    word_counts = key_words.groupBy("word").agg(F.count("*").alias("names"))
    words = F.expr("sort_array(collect_list(struct(names, word))) AS words")
    return materialize(
        skew_join(key_words, word_counts, ["word"]).groupBy("name_key").agg(words),
        "names",
    )


def find_containment_pairs(names: DataFrame) -> DataFrame:
    """Return the key pairs in which one name contains all the other's words.

    ``names`` is the output of ``with_word_counts``. A pair with identical word sets appears twice.
    """
    return (
        _join_on_rarest_words(names)
        .filter(
            f"seeker <> holder AND size(array_except({_words('seeker')}, {_words('holder')})) = 0"
        )
        .selectExpr(
            "least(seeker, holder) AS key_a", "greatest(seeker, holder) AS key_b"
        )
    )


def _words(key: str) -> str:
    return f"split(trim({key}), ' +')"


def _join_on_rarest_words(names: DataFrame) -> DataFrame:
    """Join each name (``seeker``) to every name (``holder``) that contains its rarest words.

    The words are hashed into one blocking key (``anchor``), so even names made of common words yield
    few candidates. The occasional holder with very many words is matched on the rarest word alone.
    Each name is shuffled once per blocking key, so its word list is dropped before the join.
    """
    subset_hashes = (
        f"CASE WHEN size(held) > {indices[-1]} THEN xxhash64({', '.join(f'held[{i}]' for i in indices)}) END"
        for subset_size in range(1, _ANCHOR_WORDS + 1)
        for indices in combinations(range(_FEW_WORDS), subset_size)
    )
    index_keys = f"""IF(size(held) <= {_FEW_WORDS},
        array_compact(array({", ".join(subset_hashes)})), transform(held, word -> xxhash64(word, 0)))"""
    index_side = names.selectExpr("name_key AS holder", "words.word AS held")
    probe_side = names.selectExpr("name_key AS seeker", "words.word AS sought")
    probe_keys = (
        f"array(xxhash64(slice(sought, 1, {_ANCHOR_WORDS})), xxhash64(sought[0], 0))"
    )
    # Force a sort-merge join, because Spark's size estimates ignore the fan-out from explode.
    return probe_side.selectExpr("seeker", f"explode({probe_keys}) AS anchor").join(
        index_side.selectExpr("holder", f"explode({index_keys}) AS anchor").hint(
            "merge"
        ),
        "anchor",
    )


def _get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each reviewed pair of different, non-empty keys with its latest non-null ``label``, if any."""
    normalized = repartition_if_small(reviews).withColumns(
        {name: company_key(name) for name in ("name_a", "name_b")}
    )
    pairs = normalized.selectExpr(
        "least(name_a, name_b) AS key_a", "greatest(name_a, name_b) AS key_b", "*"
    )
    order_by = [F.expr("same_company IS NOT NULL"), "reviewed_at", "review_id"]
    latest = last_per(pairs.filter("key_a NOT IN ('', key_b)"), _PAIR_KEYS, order_by)
    return latest.selectExpr(*_PAIR_KEYS, "same_company AS label", "reviewed_at")


def _with_difference_tokens(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Add a ``tokens`` column of features that describe how the two names differ.

    A word found in only one name is a spelling variant (``respelt``) if the other name has a similar
    word, or contains the same letters with different spacing. Otherwise it is ``extra``.
    """
    for side in "ab":
        pairs = pairs.join(names.toDF(f"key_{side}", f"words_{side}"), f"key_{side}")
    side_pairs = ("ab", "ba")
    unshared_exprs = {
        f"own_{side}": f"array_except(words_{side}, words_{other})"
        for side, other in side_pairs
    }
    extra_exprs = {
        f"extra_{side}": f"""filter(own_{side}, entry -> NOT exists(own_{other}, other -> {_SIMILAR_WORDS_SQL})
            AND NOT (length(entry.word) > 3 AND contains(replace(key_{other}, ' '), entry.word)))"""
        for side, other in side_pairs
    }
    summary_exprs = {
        "extras": "int(size(extra_a) > 0) + int(size(extra_b) > 0)",
        "shared": "array_intersect(words_a, words_b)",
    }
    for exprs in (unshared_exprs, extra_exprs, summary_exprs):
        pairs = pairs.withColumns({name: F.expr(sql) for name, sql in exprs.items()})

    variant_tokens = f"""transform(filter(own_b, other -> {_SIMILAR_WORDS_SQL}), other -> concat_ws(':', 'respelt',
        levenshtein(entry.word, other.word),
        abs(length(entry.word) - length(other.word)),
        int(log(8, greatest(entry.names, other.names)))))"""
    rarest_extra_buckets = (
        f"coalesce(int(log(4, get(extra_{side}, 0).names)), -1)" for side in "ab"
    )
    token_exprs = (
        "transform(extra_a || extra_b, entry -> 'extra:' || entry.word)",
        "transform(extra_a || extra_b, entry -> concat_ws(':', 'extra', extras, entry.word))",
        f"transform(extra_a || extra_b, entry -> concat_ws(':', 'extra rarity', extras, {_FREQUENCY_BUCKET_SQL}))",
        f"flatten(transform(own_a, entry -> {variant_tokens}))",
        f"transform(slice(shared, 1, 2), (entry, at) -> concat_ws(':', 'shared', extras, at, {_FREQUENCY_BUCKET_SQL}))",
        f"""array(
            'sides:' || extras,
            'edits:' || levenshtein(replace(key_a, ' '), replace(key_b, ' '), 4),
            'rarest:' || string(sort_array(array({", ".join(rarest_extra_buckets)}))),
            'sizes:' || string(sort_array(array(size(extra_a), size(extra_b)))))""",
    )
    return pairs.withColumn("tokens", F.expr(" || ".join(token_exprs)))
