"""Classify job titles by role. Job boards match searches loosely and return many unrelated postings."""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import ROLES
from leadmill.functions.text import split_words
from leadmill.learning import models
from leadmill.scratch import materialize


def fit_title_model(jobs: DataFrame, roles: Sequence[str] = ROLES) -> NaiveBayesModel:
    """Fit a naive Bayes classifier on historical job titles, using ``search_role`` as the label."""
    titles = (
        _filter_titled_rows(jobs, roles)
        .groupBy("title", "search_role")
        .agg(F.count("*").alias("weight"))
    )
    role_index = F.array_position(F.lit(list(roles)), F.col("search_role")) - 1
    return models.fit_naive_bayes(
        _with_features(titles.withColumn("label", role_index)), len(roles)
    )


def flag_off_role(
    postings: DataFrame, model: NaiveBayesModel, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Return each titled posting's ``predicted_role`` and whether it differs from ``search_role``.

    Titles are highly repetitive, so they are deduplicated before scoring.
    """
    titled_postings = _filter_titled_rows(postings, roles)
    predictions = model.transform(
        _with_features(titled_postings.select("title").distinct())
    )
    role = F.get(F.lit(list(roles)), F.col("prediction").cast("int"))
    title_roles = materialize(
        predictions.select("title", role.alias("predicted_role")), "title-roles"
    )
    return titled_postings.join(title_roles, "title").selectExpr(
        "seq",
        "search_role",
        "predicted_role",
        "predicted_role <> search_role AS off_role",
    )


def _filter_titled_rows(df: DataFrame, roles: Sequence[str]) -> DataFrame:
    return df.filter(F.col("search_role").isin(*roles)).filter("title <> ''")


def _with_features(df: DataFrame) -> DataFrame:
    """Words and adjacent pairs, since "data engineer" means more than "data" and "engineer"."""
    tokens = "words || transform(words, (word, i) -> word || ' ' || coalesce(get(words, i + 1), ''))"
    return models.hash_tokens(
        df.withColumn("words", split_words("title")).withColumn(
            "tokens", F.expr(tokens)
        )
    )
