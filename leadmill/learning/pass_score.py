"""Predict which companies will qualify, using only features available before a paid lookup."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.text import split_words
from leadmill.functions.times import timestamp_literal
from leadmill.learning import models
from leadmill.scratch import materialize


def predict_pass_scores(
    companies: DataFrame, jobs: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict each company's ``pass_score``, training on those first seen before ``train_before``.

    Labels are the lookup results. Features are the words of the company name (including its legal
    form), the words of its job titles, and its number of job postings.
    """
    labelled = companies.selectExpr(
        "id AS company_id",
        "name",
        "first_seen_at",
        "CASE passed_lookup WHEN 'yes' THEN true WHEN 'no' THEN false END AS label",
    )
    tokens = F.concat(
        models.prefix_tokens("name", split_words("name")),
        F.expr("coalesce(hiring_tokens, array('adverts:none'))"),
    )
    examples = labelled.join(_build_job_tokens(jobs), "company_id", "left").select(
        "company_id",
        models.split_by_time(
            "label", "first_seen_at", timestamp_literal(train_before)
        ).alias("data_split"),
        "label",
        tokens.alias("tokens"),
    )
    df = models.hash_tokens(materialize(examples, "company-tokens"))
    return models.with_probability(
        df, models.fit_logistic_regression(df), "pass_score"
    ).drop("tokens", "features")


def _build_job_tokens(jobs: DataFrame) -> DataFrame:
    """Return each company's title tokens, plus a token for every log-scale bucket its posting count reaches.

    Words are hashed before aggregation to bound the size of each company's set.
    """
    count_tokens = (
        "transform(sequence(0, int(2 * log2(adverts))), level -> 'adverts:' || level)"
    )
    hash_buckets = F.transform(
        F.array_distinct(split_words("title")),
        lambda word: F.pmod(F.hash(word), F.lit(models.NUM_HASHED_FEATURES)),
    )
    return (
        jobs.select(
            "company_id", F.posexplode_outer(hash_buckets).alias("place", "slot")
        )
        .groupBy("company_id")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS adverts"),
            F.expr("collect_set('title:' || slot) AS titles"),
        )
        .selectExpr("company_id", f"titles || {count_tokens} AS hiring_tokens")
    )
