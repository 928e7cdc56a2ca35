"""Entity resolution: cluster name variants and merge duplicate companies in the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.config import MATCH_THRESHOLD
from leadmill.functions.text import strip_and_lower, empty_to_null
from leadmill.operators.dedupe import assign_to_survivors
from leadmill.operators.domains import Blocklist, clean_domains
from leadmill.operators.floods import connecting_pairs
from leadmill.operators.graphs import connected_components
from leadmill.operators.postings import filter_named_postings
from leadmill.operators.relational import skew_join, first_per_group, union_all
from leadmill.scratch import materialize


def spellings(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Count ``postings`` and ``companies`` per non-empty ``name_key`` and materialize the result."""
    posting_keys = filter_named_postings(postings).selectExpr(
        "name_key", "true AS posted"
    )
    registry_keys = companies.filter("normalized_key <> ''").selectExpr(
        "normalized_key", "false"
    )
    counts = (
        posting_keys.union(registry_keys)
        .groupBy("name_key")
        .agg(
            F.expr("count_if(posted) AS postings"),
            F.expr("count_if(NOT posted) AS companies"),
        )
    )
    return materialize(counts, "spellings")


def name_clusters(keys: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Cluster the output of ``spellings`` by transitive fuzzy matches and add per-cluster totals.

    Unmatched keys form singleton clusters and skip the aggregation shuffle.
    """
    components = connected_components(
        connecting_pairs(keys.select("name_key"), threshold)
    )
    labelled = materialize(
        keys.join(components.toDF("name_key", "component"), "name_key", "left"),
        "labelled",
    )
    matched = labelled.filter("component IS NOT NULL")
    singletons = labelled.filter("component IS NULL")
    cluster_totals = matched.groupBy("component").agg(
        F.min("name_key").alias("cluster_key"),
        F.count("*").alias("cluster_keys"),
        F.sum("postings").alias("cluster_postings"),
        F.sum("companies").alias("cluster_companies"),
    )
    clustered = skew_join(
        matched.select("name_key", "component"), cluster_totals, ["component"]
    ).drop("component")
    return clustered.union(
        singletons.selectExpr(
            "name_key", "name_key AS own", "1L", "postings", "companies"
        )
    )


def identity_groups(
    companies: DataFrame,
    contacts: DataFrame,
    blocklist: Blocklist,
    threshold: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Group companies connected transitively by matching names, domains or contact emails.

    Companies that share an identifier are each linked to the lowest id among them, so a domain
    shared by n companies produces n edges instead of n * n.
    """
    registry = companies.withColumnRenamed("id", "company_id")
    valid_contacts = contacts.join(
        registry.select("company_id"), "company_id", "left_semi"
    )
    identifiers = union_all(
        df.select("company_id", F.lit(kind).alias("kind"), value.alias("trait"))
        for kind, df, value in (
            ("name", registry, empty_to_null("normalized_key")),
            ("domain", clean_domains(registry, "domain", blocklist), F.col("domain")),
            ("email", valid_contacts, empty_to_null(strip_and_lower("email"))),
        )
    )
    identifiers = materialize(identifiers, "traits").filter("trait IS NOT NULL")
    hubs = materialize(
        identifiers.groupBy("kind", "trait").agg(F.min("company_id").alias("hub")),
        "hubs",
    )
    name_hubs = hubs.filter("kind = 'name'").select("trait", "hub")
    fuzzy_name_edges = (
        connecting_pairs(name_hubs.select("trait"), threshold)
        .join(name_hubs.toDF("key_a", "hub_a"), "key_a")
        .join(name_hubs.toDF("key_b", "hub_b"), "key_b")
        .select("hub_a", "hub_b")
    )
    edges = (
        identifiers.join(hubs, ["kind", "trait"])
        .select("company_id", "hub")
        .union(fuzzy_name_edges)
    )

    synced = contacts.filter("synced_at IS NOT NULL").selectExpr(
        "company_id", "true AS synced"
    )
    return _add_component_totals(
        registry.select("company_id").join(synced.distinct(), "company_id", "left"),
        "company_id",
        edges,
        F.min("company_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.expr("count(synced) > 0 AS group_synced"),
    )


def _add_component_totals(
    nodes: DataFrame, node: str, links: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each ``node`` with ``aggregates`` computed over its connected component in ``links``."""
    components = connected_components(links).toDF(node, "component")
    labelled = nodes.join(components, node, "left").withColumn(
        "component", F.coalesce("component", node)
    )
    component_totals = labelled.groupBy("component").agg(*aggregates)
    return skew_join(
        labelled.select(node, "component"), component_totals, ["component"]
    ).drop("component")


def build_merge_map(
    companies: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Map each ``company_id`` to a ``kept_id``: its best-matching earlier survivor, or else itself."""
    company_keys = companies.selectExpr(
        "id AS company_id", "normalized_key AS name_key"
    )
    matched = assign_to_survivors(
        company_keys.filter("name_key <> ''"), threshold, order="company_id"
    )
    missing_key = company_keys.filter("coalesce(name_key, '') = ''")
    return matched.selectExpr("company_id", "survivor AS kept_id").union(
        missing_key.select("company_id", "company_id")
    )


def reassign_jobs(jobs: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Reassign jobs to their surviving company. Jobs of unknown companies are unchanged."""
    return _remap_company_ids(jobs, merge_map.filter("company_id <> kept_id")).drop(
        "kept_id"
    )


def reassign_contacts(contacts: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Reassign contacts to their surviving company and deduplicate by email, preferring synced rows.

    Contacts with a null email or an unknown company are always kept.
    """
    remapped = _remap_company_ids(contacts, merge_map).selectExpr(
        "* EXCEPT (kept_id)",
        "CASE WHEN email IS NULL OR kept_id IS NULL THEN id END AS alone",
    )
    priority_order = [F.expr("synced_at IS NULL"), "id"]
    return first_per_group(
        remapped, ["company_id", "email", "alone"], priority_order
    ).drop("alone")


def reassign_lookups(lookups: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Keep one open lookup per surviving company: its own, or else that of its earliest duplicate."""
    remapped = _remap_company_ids(
        lookups.withColumn("asked_for", F.col("company_id")), merge_map
    )
    return first_per_group(remapped, ["company_id"], ["asked_for"]).select(
        *lookups.columns
    )


def _remap_company_ids(df: DataFrame, merge_map: DataFrame) -> DataFrame:
    joined = df.join(merge_map, "company_id", "left")
    return joined.withColumn("company_id", F.coalesce("kept_id", "company_id"))
