"""Predict which candidate email addresses will pass verification."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.times import timestamp_literal
from leadmill.learning import models
from leadmill.operators import discovery
from leadmill.scratch import materialize

_MAILBOX_SQL = "lower(substring_index(email, '@', 1))"
_HOST_SQL = "lower(substring_index(email, '@', -1))"

# Features aggregated over all finder responses for an email address.
_RESPONSE_FEATURES = {
    "asked_by_domain": "bool_or(lookup_type = 'domain')",
    "at_asked_domain": f"bool_or(lower(lookup_value) = {_HOST_SQL})",
    "has_first_name": f"bool_or(first_name <> '' AND contains({_MAILBOX_SQL}, lower(first_name)))",
    "has_last_name": f"bool_or(last_name <> '' AND contains({_MAILBOX_SQL}, lower(last_name)))",
    "category": "min(lower(category))",
}

_ADDRESS_FEATURES = {
    "mailbox": _MAILBOX_SQL,
    "shape": rf"regexp_replace({_MAILBOX_SQL}, r'\p{{L}}+', 'a')",
    "host": _HOST_SQL,
    "ending": f"substring_index({_HOST_SQL}, '.', -1)",
}


def score_email_acceptance(
    finder_responses: DataFrame, verifications: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict ``ok_score`` for each candidate address, training on verifications received before a cutoff."""
    addresses = (
        discovery.candidates(finder_responses)
        .groupBy("email")
        .agg(
            *(
                F.expr(f"{sql} AS {feature}")
                for feature, sql in _RESPONSE_FEATURES.items()
            )
        )
    )
    labels = discovery.get_latest_verifications(verifications).selectExpr(
        "email", "received_at", "nullif(status, 'error') = 'ok' AS label"
    )
    feature_exprs = {
        **_ADDRESS_FEATURES,
        **{feature: feature for feature in _RESPONSE_FEATURES},
    }
    tokens_sql = ", ".join(
        f"concat_ws(':', '{feature}', string({sql}))"
        for feature, sql in feature_exprs.items()
    )
    tokens_df = addresses.join(labels, "email", "left").select(
        "email",
        models.split_by_time(
            "label", "received_at", timestamp_literal(train_before)
        ).alias("data_split"),
        "label",
        F.expr(f"array({tokens_sql}) AS tokens"),
    )
    features_df = models.hash_tokens(materialize(tokens_df, "address-tokens"))
    return models.with_probability(
        features_df, models.fit_logistic_regression(features_df), "ok_score"
    ).drop("tokens", "features")
