"""Queries for company lookups and their verdicts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators import dedupe, domains, enrichment, matching
from leadmill.operators.postings import filter_named_postings
from leadmill.parallel import run_concurrently
from leadmill.plans import company_jobs, steps
from leadmill.plans.replies import get_latest_verdicts
from leadmill.queries.trial import TRIAL_RUN_TIME, trial
from leadmill.reports import tuning
from leadmill.schemas import COMPANIES, ENRICHMENT_RESPONSES, POSTINGS
from leadmill.scratch import materialize
from leadmill.sources.inputs import Inputs


def enrichment_queue(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return the distinct companies that a run must look up, with the name to request."""
    return company_jobs.request_lookups(*trial(spark, data_dir), run_time)


def enrichment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a run's lookup queue with the available verdicts."""
    inputs = Inputs(spark, data_dir)
    employers = inputs.read(POSTINGS).select("seq", "company")
    resolved = matching.resolve_postings(employers, inputs.read(COMPANIES))
    return steps.queued_lookups(resolved, inputs).select(
        "company_id",
        "name",
        "request_key",
        "lookup_status",
        *enrichment.VERDICT_COLUMNS
    )


def parse_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lookup response into a typed record, or report why it yields none."""
    records = enrichment.parse_records(
        Inputs(spark, data_dir).read(ENRICHMENT_RESPONSES)
    )
    return records.drop("received_at").distinct()


def enrichment_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where lookup responses violate the record schema requested from the service."""
    violations = enrichment.find_schema_violations(
        Inputs(spark, data_dir).read(ENRICHMENT_RESPONSES)
    )
    return violations.select("response_id", "member_name", "request_key", "problem")


def clean_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every domain in the postings and registry with its cleaned value or rejection reason."""
    inputs = Inputs(spark, data_dir)
    posting_domains = inputs.read(POSTINGS).selectExpr("company_site AS raw_domain")
    raw_domains = posting_domains.union(
        inputs.read(COMPANIES).select("domain")
    ).dropna()
    domain_counts = raw_domains.groupBy("raw_domain").agg(F.count("*").alias("uses"))
    return domains.clean_domains(
        domain_counts, "raw_domain", inputs.blocklist
    ).selectExpr("raw_domain", "uses", "domain_status AS status", "domain")


def company_qualify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each looked-up company's verdict, based on the size and type in its latest response."""
    verdicts = get_latest_verdicts(Inputs(spark, data_dir))
    return verdicts.select("request_key", "response_id", *enrichment.VERDICT_COLUMNS)


def qualified_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which small companies are hiring for data roles and why the others were rejected."""
    inputs = Inputs(spark, data_dir)
    columns = ("seq", "name", "name_key", "search_role", "title")
    deduplicated, verdicts = run_concurrently(
        spark,
        lambda: dedupe.fuzzy_dedupe(
            filter_named_postings(inputs.read(POSTINGS)).select(*columns)
        ),
        lambda: materialize(get_latest_verdicts(inputs), "verdicts"),
    )
    enriched = enrichment.join_verdicts(deduplicated, verdicts, "name_key")
    return enriched.select(*columns, "lookup_status", *enrichment.VERDICT_COLUMNS)


def company_enrichment(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Resolve postings to companies, merge in their verdicts and return the registry."""
    store, inputs = trial(spark, data_dir)
    company_jobs.enrich_companies(store, inputs, run_time)
    return store.read(COMPANIES)


def company_lookup_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update every company that has a newer verdict available and return the registry."""
    store, inputs = trial(spark, data_dir)
    company_jobs.refresh_verdicts(store, inputs)
    return store.read(COMPANIES)


def pending_lookup_retry(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Apply late-arriving responses to the pending companies and return those companies."""
    store, inputs = trial(spark, data_dir)
    retried = company_jobs.retry_pending_lookups(store, inputs, run_time).toDF(
        "id", "lookup_status"
    )
    return retried.join(store.read(COMPANIES), "id").select(
        "id", "lookup_status", *enrichment.VERDICT_COLUMNS, "last_looked_up_at"
    )


def late_reply_settlement(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return the companies that a run left without a verdict, after applying their responses a day later."""
    store, inputs = trial(spark, data_dir)
    inputs_without_responses = inputs.replacing(
        ENRICHMENT_RESPONSES, ENRICHMENT_RESPONSES.empty(spark)
    )
    company_jobs.request_lookups(store, inputs_without_responses, run_time)
    late_results = company_jobs.settle_late_replies(
        store, inputs, run_time + timedelta(days=1)
    )
    verdict_columns = (*enrichment.VERDICT_COLUMNS, "last_looked_up_at")
    companies = store.read(COMPANIES).join(
        late_results.withColumnRenamed("company_id", "id"), "id"
    )
    return companies.select(
        "id", "normalized_key", "request_key", "lookup_status", *verdict_columns
    )


def outstanding_requests(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return the distinct requests still to be sent to the three paid services after a run."""
    return company_jobs.publish_outstanding_requests(*trial(spark, data_dir), run_time)


def verdict_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached verdicts that a newer response contradicts. Cached verdicts never expire."""
    inputs = Inputs(spark, data_dir)
    verdicts = enrichment.compute_verdicts(
        enrichment.parse_latest_records(inputs.read(ENRICHMENT_RESPONSES))
    )
    return enrichment.verdict_drift(inputs.read(COMPANIES), verdicts)


def size_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many companies would pass, and why the rest would fail, under different size limits."""
    return tuning.size_limit_sweep(Inputs(spark, data_dir).read(ENRICHMENT_RESPONSES))
