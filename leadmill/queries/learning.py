"""Queries that train models on the stored history and return their predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from leadmill.learning import (
    email_acceptance,
    name_matcher,
    pass_score,
    segments,
    title_role,
)
from leadmill.schemas import (
    COMPANIES,
    FINDER_RESPONSES,
    JOBS,
    NAME_REVIEWS,
    POSTINGS,
    VERIFICATIONS,
)
from leadmill.sources.inputs import Inputs

# Default training cutoffs. Labels at or after the cutoff are held out for testing.
VERDICT_CUTOFF = datetime(2025, 4, 15, tzinfo=UTC)
OPINION_CUTOFF = datetime(2025, 4, 15, tzinfo=UTC)
VERIFICATION_CUTOFF = datetime(2025, 6, 5, tzinfo=UTC)


def learned_pass_score(
    spark: SparkSession, data_dir: str, train_before: datetime = VERDICT_CUTOFF
) -> DataFrame:
    """Predict each company's probability of qualifying, to prioritize paid lookups."""
    inputs = Inputs(spark, data_dir)
    return pass_score.predict_pass_scores(
        inputs.read(COMPANIES), inputs.read(JOBS), train_before
    )


def learned_email_acceptance(
    spark: SparkSession, data_dir: str, train_before: datetime = VERIFICATION_CUTOFF
) -> DataFrame:
    """Predict each discovered email's probability of being accepted, to prioritize verification."""
    inputs = Inputs(spark, data_dir)
    finder_responses = inputs.read(FINDER_RESPONSES)
    verifications = inputs.read(VERIFICATIONS)
    return email_acceptance.score_email_acceptance(
        finder_responses, verifications, train_before
    )


def learned_title_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's role from its title, flagging mismatches with the searched role."""
    inputs = Inputs(spark, data_dir)
    model = title_role.fit_title_model(inputs.read(JOBS))
    return title_role.flag_off_role(inputs.read(POSTINGS), model)


def learned_name_matcher(
    spark: SparkSession, data_dir: str, train_before: datetime = OPINION_CUTOFF
) -> DataFrame:
    """Predict the probability that two employer names match, allowing for reordered or extra words."""
    tables = map(Inputs(spark, data_dir).read, (POSTINGS, COMPANIES, NAME_REVIEWS))
    return name_matcher.predict_name_matches(*tables, train_before)


def industry_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each company a market segment and audience for campaign targeting."""
    return segments.assign_industry_segments(Inputs(spark, data_dir).read(COMPANIES))
