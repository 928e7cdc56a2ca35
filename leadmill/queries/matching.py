"""Queries that match employer names against each other and against the registry."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators import dedupe, history, identity, matching, postings
from leadmill.operators.similarity_join import similar_pairs
from leadmill.parallel import repartition_if_small
from leadmill.plans.signatures import sign_registry
from leadmill.queries.trial import trial
from leadmill.reports import tuning
from leadmill.schemas import COMPANIES, CONTACTS, JOBS, POSTINGS, REGISTRY_SIGNATURES
from leadmill.sources.inputs import Inputs


def score_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity between a reposted advert's employer name and its stored company."""
    inputs = Inputs(spark, data_dir)
    pairs = history.reposted_name_pairs(*map(inputs.read, (POSTINGS, JOBS, COMPANIES)))
    key_pairs = pairs.select("name_key", "company_id", "registry_key")
    return matching.score_pairs(key_pairs, "name_key", "registry_key")


def name_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of near-duplicate employer keys in the postings."""
    return similar_pairs(
        postings.get_distinct_name_keys(Inputs(spark, data_dir).read(POSTINGS))
    )


def approx_name_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all near-duplicate pairs among the posting and registry keys.

    The result is exact, because an approximate join would be no faster.
    """
    inputs = Inputs(spark, data_dir)
    keys = identity.spellings(inputs.read(POSTINGS), inputs.read(COMPANIES)).select(
        "name_key"
    )
    return similar_pairs(keys)


def registry_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate companies for each posted name, to surface ambiguous matches."""
    inputs = Inputs(spark, data_dir)
    keys = postings.get_distinct_name_keys(inputs.read(POSTINGS))
    return matching.match_candidates(keys, inputs.read(COMPANIES))


def registry_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting with its best registry match, if any."""
    return _linked_postings(Inputs(spark, data_dir))


def registry_signed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``registry_best_match`` using the stored registry signatures, as scheduled runs do."""
    store, inputs = trial(spark, data_dir)
    sign_registry(store)
    return _linked_postings(inputs, store.read(REGISTRY_SIGNATURES))


def _linked_postings(inputs: Inputs, signatures: DataFrame | None = None) -> DataFrame:
    normalized = postings.normalize_company_names(
        repartition_if_small(inputs.read(POSTINGS))
    )
    linked = matching.link_to_registry(
        normalized.select("seq", "name_key"), inputs.read(COMPANIES), signed=signatures
    )
    return linked.select("seq", "name_key", "company_id", "score", "match_type")


def fuzzy_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first posting per employer, treating near-duplicate names as the same employer."""
    named_postings = postings.filter_named_postings(
        Inputs(spark, data_dir).read(POSTINGS)
    )
    columns = ("seq", "name", "name_key", *history.HISTORY_COLUMNS)
    return dedupe.fuzzy_dedupe(named_postings.select(*columns)).select(*columns)


def fuzzy_dedupe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each scrape independently and in search order, as a scheduled run does."""
    search_results = (
        Inputs(spark, data_dir)
        .read(POSTINGS)
        .select(*postings.POSITION_COLUMNS, "company")
    )
    columns = (
        "seq",
        "scrape_day",
        "run_pos",
        "name",
        "name_key",
        "search_role",
        "site",
    )
    named_postings = postings.filter_named_postings(
        postings.add_search_order(search_results)
    ).select(*columns, "visit_no")
    return dedupe.fuzzy_dedupe(
        named_postings, order="visit_no", within=["scrape_day"]
    ).select(*columns)


def dedupe_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each posting with an employer name to its surviving posting after deduplication."""
    named_postings = postings.filter_named_postings(
        Inputs(spark, data_dir).read(POSTINGS)
    )
    assignments = dedupe.assign_to_survivors(named_postings.select("seq", "name_key"))
    return assignments.withColumnRenamed("survivor", "survivor_seq")


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all name variants in the postings and registry by transitive fuzzy matches."""
    inputs = Inputs(spark, data_dir)
    return identity.name_clusters(
        identity.spellings(inputs.read(POSTINGS), inputs.read(COMPANIES))
    )


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registry companies that are the same organization, so that each is contacted only once."""
    inputs = Inputs(spark, data_dir)
    return identity.identity_groups(
        inputs.read(COMPANIES), inputs.read(CONTACTS), inputs.blocklist
    )


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the match threshold affects the number of retained postings and paid lookups."""
    inputs = Inputs(spark, data_dir)
    return tuning.match_threshold_sweep(inputs.read(POSTINGS), inputs.read(COMPANIES))


def cache_status_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employer's first posting and whether it has a cached verdict or needs a lookup."""
    inputs = Inputs(spark, data_dir)
    companies = inputs.read(COMPANIES)
    employers = matching.find_employers(
        inputs.read(POSTINGS).select("seq", "company"), companies
    )
    return matching.classify_employers(employers, companies).selectExpr(
        "seq",
        "name_key",
        "company_id",
        "status",
        f"{matching.NEEDS_LOOKUP} AS needs_lookup",
    )


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a run by counting its cached, pending and new employers."""
    raw_postings = Inputs(spark, data_dir).read(POSTINGS)
    return matching.classification_summary(
        raw_postings, cache_status_route(spark, data_dir)
    )
