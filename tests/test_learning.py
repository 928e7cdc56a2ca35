from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from leadmill.learning import name_matcher
from leadmill.learning.email_acceptance import score_email_acceptance
from leadmill.learning.name_matcher import predict_name_matches
from leadmill.learning.pass_score import predict_pass_scores
from leadmill.learning.segments import assign_industry_segments
from leadmill.learning.title_role import fit_title_model, flag_off_role
from leadmill.queries import learning
from leadmill.schemas import (
    COMPANIES,
    FINDER_RESPONSES,
    JOBS,
    NAME_REVIEWS,
    POSTINGS,
    VERIFICATIONS,
)
from leadmill.sources.inputs import Inputs
from tests.expected import SqlOracle
from tests.scenario import company, posting
from tests.support import (
    assert_same_rows,
    columns,
    create_df,
    june_datetime,
    collect_tuples,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def held_out_auc(scored_pdf, score_col):
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    is_positive = test_pdf.label.astype(bool)
    u_statistic = (
        test_pdf[score_col].rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / is_positive.sum() / (~is_positive).sum()


def assert_same_scores(left, right, key_col, score_col):
    left, right = (
        scores.set_index(key_col)[score_col].sort_index() for scores in (left, right)
    )
    assert left.between(0, 1).all()
    assert list(left) == pytest.approx(list(right), abs=1e-6)


def test_pass_scores_predict_holdout_without_label_leakage(spark, folder):
    scored_pdf = learning.learned_pass_score(spark, folder).toPandas()
    assert held_out_auc(scored_pdf, "pass_score") >= 0.85

    inputs = Inputs(spark, folder)
    cutoff = learning.VERDICT_CUTOFF
    masked_label = F.when(
        F.col("first_seen_at") < cutoff, F.col("passed_lookup")
    ).otherwise("yes")
    masked_df = inputs.read(COMPANIES).select(
        "id", "name", "first_seen_at", masked_label.alias("passed_lookup")
    )
    rescored_pdf = predict_pass_scores(masked_df, inputs.read(JOBS), cutoff).toPandas()
    assert_same_scores(scored_pdf, rescored_pdf, "company_id", "pass_score")


def test_acceptance_scores_predict_holdout_without_label_leakage(spark, folder):
    scored_pdf = learning.learned_email_acceptance(spark, folder).toPandas()
    assert held_out_auc(scored_pdf, "ok_score") >= 0.7

    inputs = Inputs(spark, folder)
    cutoff = learning.VERIFICATION_CUTOFF
    masked_label = F.when(F.col("received_at") < cutoff, F.col("result")).otherwise(
        "invalid"
    )
    masked_df = inputs.read(VERIFICATIONS).withColumn("result", masked_label)
    rescored_pdf = score_email_acceptance(
        inputs.read(FINDER_RESPONSES), masked_df, cutoff
    ).toPandas()
    assert_same_scores(scored_pdf, rescored_pdf, "email", "ok_score")


def test_pass_scores_handle_single_class_labels_with_observation(spark):
    companies = create_df(
        spark, COMPANIES, [company(1, "Acme", "yes"), company(2, "Globex")]
    )
    scored_df = predict_pass_scores(
        companies, create_df(spark, JOBS, []), june_datetime(9)
    )
    rows = scored_df.observe(Observation(), F.count("*")).collect()
    assert [0.5 < row.pass_score < 1 for row in rows] == [True, True]


def test_most_titles_match_search_role(spark, folder):
    flagged_pdf = learning.learned_title_role(spark, folder).toPandas()
    assert flagged_pdf.predicted_role.notna().all()
    assert flagged_pdf.off_role.mean() <= 0.3


def test_role_is_predicted_from_title_only(spark):
    history = [
        ("ETL Developer", "data engineer"),
        ("Insights Lead", "data analyst"),
        ("Insights", "x"),
    ]
    jobs = create_df(
        spark, JOBS, [{"title": title, "search_role": role} for title, role in history]
    )
    titles = ["Senior ETL developer", "INSIGHTS LEAD", "", None]
    postings = create_df(
        spark,
        POSTINGS,
        [posting(n, "Acme", title=text) for n, text in enumerate(titles)],
    )
    flagged_df = flag_off_role(postings, fit_title_model(jobs))
    assert collect_tuples(flagged_df, "seq", "predicted_role", "off_role") == [
        (0, "data engineer", False),
        (1, "data analyst", True),
    ]


@pytest.fixture(scope="module")
def judged_pairs(spark, folder):
    return (
        learning.learned_name_matcher(spark, folder)
        .toPandas()
        .set_index(["key_a", "key_b"])
        .sort_index()
    )


@pytest.mark.parametrize("size, least", [("sf0.01", 0.8), ("sf0.1", 0.85)])
def test_name_matcher_meets_holdout_precision_and_recall(
    spark, data_root, judged_pairs, size, least
):
    is_large = size == "sf0.1"
    pairs = (
        learning.learned_name_matcher(spark, str(data_root / size)).toPandas()
        if is_large
        else judged_pairs
    )
    test_pdf = pairs[pairs.data_split == "test"]
    is_positive = test_pdf.label.astype(bool)
    assert (
        min(
            is_positive[test_pdf.is_match].mean(), test_pdf.is_match[is_positive].mean()
        )
        >= least
    )


def test_name_matcher_returns_all_candidates_with_latest_label(folder, judged_pairs):
    oracle = SqlOracle(folder)
    oracle.replace(name_reviews=f"FROM '{folder}/name_reviews.parquet'")
    actual = pa.Table.from_pandas(judged_pairs[["label", "data_split"]].reset_index())
    assert_same_rows(actual, oracle.query("name_pair_labels"))


def test_holdout_labels_and_duplicate_reviews_do_not_affect_predictions(
    spark, folder, judged_pairs
):
    inputs = Inputs(spark, folder)
    cutoff = learning.OPINION_CUTOFF
    flipped_label = F.col("same_company") != (F.col("reviewed_at") >= cutoff)
    reviews = inputs.read(NAME_REVIEWS).withColumn("same_company", flipped_label)
    rescored_df = predict_name_matches(
        inputs.read(POSTINGS), inputs.read(COMPANIES), reviews.union(reviews), cutoff
    )
    probabilities = (
        rescored_df.toPandas().set_index(["key_a", "key_b"]).sort_index().probability
    )
    assert probabilities.to_numpy() == pytest.approx(
        judged_pairs.probability.to_numpy(), abs=1e-6
    )


def test_blocking_limits_candidates_for_common_words_without_losing_containment_pairs(
    spark,
):
    rng = Random(1)
    words = [f"word{i}" for i in range(40)]
    names = {" ".join(rng.sample(words, rng.choice([3, 3, 4, 5]))) for _ in range(1500)}
    names |= {" ".join(words[:12]), " ".join(words[:9]), "word1 word1", "word2 word1"}
    names_df = name_matcher.with_word_counts(columns(spark, name_key=sorted(names)))
    tokens = {name: set(name.split()) for name in names}
    pairs = [
        (a, b)
        for a, b in combinations(sorted(names), 2)
        if tokens[a] <= tokens[b] or tokens[b] <= tokens[a]
    ]
    assert (
        sorted(
            collect_tuples(
                name_matcher.find_containment_pairs(names_df).distinct(),
                "key_a",
                "key_b",
            )
        )
        == pairs
    )
    assert name_matcher._join_on_rarest_words(names_df).count() < 2 * (
        len(names) + len(pairs)
    )


def test_candidate_join_does_not_shuffle_word_arrays(spark):
    names_df = name_matcher.with_word_counts(
        columns(spark, name_key=["acme", " labs  acme acme", "bolt labs"])
    )
    assert sorted(name_matcher._join_on_rarest_words(names_df).columns) == [
        "anchor",
        "holder",
        "seeker",
    ]
    assert collect_tuples(
        name_matcher.find_containment_pairs(names_df), "key_a", "key_b"
    ) == [(" labs  acme acme", "acme")]


def test_segments_are_derived_from_full_phrase(spark):
    expected = {
        "Provider of payroll software": "payroll software",
        "Cloud payroll software": "payroll software",
        "Provider of dental care": "dental care",
        "Leading specialists in dental care": "dental care",
        "Oil and gas drilling": "gas drilling",
        "Offshore oil and gas drilling": "gas drilling",
        "Oil and vinegar shop": "other",
        "Dental clinic": "dental clinic",
        "Dental clinics": "dental clinic",
    }
    rows = [company(i, "Acme", industry=phrase) for i, phrase in enumerate(expected)]
    assert (
        dict(
            collect_tuples(
                assign_industry_segments(create_df(spark, COMPANIES, rows)),
                "industry",
                "segment",
            )
        )
        == expected
    )


def test_segments_ignore_qualifiers_and_audiences(spark):
    expected = {
        "Online meal delivery for small farms": ("meal delivery", "small farms"),
        "Low-Cost Meal Delivery": ("meal delivery", None),
        "meal delivery and related services": ("meal delivery", None),
        "video editing tools": ("video editing tools", None),
        "Custom video editing tools for clinics": ("video editing tools", "clinics"),
        "parcel delivery": ("delivery", None),
        "beekeeping": ("other", None),
        " ": ("unknown", None),
        None: ("unknown", None),
    }
    rows = [company(i, "Acme", industry=phrase) for i, phrase in enumerate(expected)]
    actual = assign_industry_segments(create_df(spark, COMPANIES, rows)).collect()
    assert {row.industry: (row.segment, row.audience) for row in actual} == expected
    assert {
        row.segment_companies for row in actual if row.segment == "meal delivery"
    } == {3}


def test_segments_reduce_industry_cardinality(spark, folder):
    segments = learning.industry_segments(spark, folder).toPandas()
    assert segments.company_id.is_unique
    assert segments.segment.nunique() * 10 < segments.industry.nunique()
    assert (segments.segment == "other").mean() < 0.01
