"""Filter, limit and order raw search results, and normalize their employer names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill import config
from leadmill.functions.names import company_key, display_name
from leadmill.functions.rows import pushdown_barrier
from leadmill.functions.text import null_to_empty
from leadmill.functions.times import HOUR_MICROS, micros_between, utc_day
from leadmill.operators.numbering import number_rows
from leadmill.parallel import repartition_if_small
from leadmill.scratch import materialize

SEARCH_KEY = ("scrape_day", "search_role", "site")
POSITION_COLUMNS = ("seq", "scraped_at", "search_role", "site", "result_pos")


def filter_by_lookback(
    postings: DataFrame, hours: int = config.LOOKBACK_HOURS
) -> DataFrame:
    """Keep postings that were less than ``hours`` old, and not future-dated, at scrape time."""
    age_micros = micros_between("posted_at", "scraped_at")
    return postings.filter((age_micros >= 0) & (age_micros < hours * HOUR_MICROS))


def filter_searches(
    postings: DataFrame,
    roles: Sequence[str] = config.ROLES,
    sites: Sequence[str] = config.SITES,
    country: str = config.COUNTRY,
    hours: int = config.LOOKBACK_HOURS,
) -> DataFrame:
    """Keep postings that match the search criteria. Job boards also return unrelated and stale results."""
    matches_search = (
        F.col("search_role").isin(*roles)
        & F.col("site").isin(*sites)
        & (F.col("country") == country)
    )
    return filter_by_lookback(postings.filter(matches_search), hours)


def add_search_key(postings: DataFrame) -> DataFrame:
    """Populate the ``SEARCH_KEY`` columns: add ``scrape_day`` and replace a null ``site`` with ``''``."""
    return postings.withColumns(
        {"scrape_day": utc_day("scraped_at"), "site": null_to_empty("site")}
    )


def cap_results(
    postings: DataFrame, limit: int = config.RESULTS_PER_SEARCH
) -> DataFrame:
    """Return the first ``limit`` results per search and scrape day, with their ``result_rank``.

    Spark applies the limit within each input partition, so rows beyond it are not shuffled.
    """
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy("result_pos", "seq")
    ranked = add_search_key(postings).withColumn(
        "result_rank", F.row_number().over(search_window)
    )
    return ranked.filter(F.col("result_rank") <= limit)


def add_search_order(
    postings: DataFrame,
    roles: Sequence[str] = config.ROLES,
    sites: Sequence[str] = config.SITES,
) -> DataFrame:
    """Number the results for the given roles and sites by day, role, site and result position.

    Requires the ``POSITION_COLUMNS``. Adds ``scrape_day``, ``run_pos`` (the zero-based position
    within the day) and ``visit_no`` (the row number across all days).
    """
    filtered = postings.filter(
        F.col("search_role").isin(*roles) & F.col("site").isin(*sites)
    )
    with_sort_keys = filtered.withColumns(
        {
            "scrape_day": utc_day("scraped_at"),
            "role_no": F.array_position(F.lit(list(roles)), F.col("search_role")),
            "site_no": F.array_position(F.lit(list(sites)), F.col("site")),
        }
    )
    order = ["scrape_day", "role_no", "site_no", "result_pos", "seq"]
    numbered = number_rows(with_sort_keys, order, "visit_no")
    # Safe to broadcast: one small row per calendar day, regardless of the number of postings.
    day_starts = numbered.groupBy("scrape_day").agg(
        F.min("visit_no").alias("day_start")
    )
    return numbered.join(F.broadcast(day_starts), "scrape_day").selectExpr(
        "* EXCEPT (role_no, site_no, day_start)", "visit_no - day_start AS run_pos"
    )


def normalize_company_names(df: DataFrame, column: str = "company") -> DataFrame:
    """Add the trimmed ``name``, its normalized ``name_key``, and a ``usable`` flag for non-empty keys."""
    normalized = df.withColumns(
        {"name": display_name(column), "name_key": company_key(column)}
    )
    return normalized.selectExpr("*", "name_key <> '' AS usable")


def filter_named_postings(postings: DataFrame) -> DataFrame:
    """Add the employer's ``name`` and ``name_key``, and drop postings whose key is empty."""
    name = display_name("company")
    key = pushdown_barrier(company_key("company"))
    normalized = repartition_if_small(postings).select(
        "*", name.alias("name"), key.alias("name_key")
    )
    return normalized.filter("name_key <> ''")


def has_named_postings(postings: DataFrame) -> bool:
    """Return whether ``filter_named_postings`` would keep any row, stopping at the first match."""
    return not postings.filter(company_key("company") != "").isEmpty()


def get_distinct_name_keys(postings: DataFrame) -> DataFrame:
    """Materialize the distinct ``name_key`` values from ``filter_named_postings``."""
    return materialize(
        filter_named_postings(postings).select("name_key").distinct(), "keys"
    )


def nameless_postings(postings: DataFrame) -> DataFrame:
    """Return the postings dropped by ``filter_named_postings``, with a ``reason`` column."""
    reason = F.when(display_name("company") == "", "no_name").otherwise("empty_key")
    return postings.filter(company_key("company") == "").withColumn("reason", reason)


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to string, converting NaN and ``''`` to null. Whitespace is not trimmed."""
    dtypes = dict(df.dtypes)

    def nan_to_null_expr(column: str) -> str:
        is_float = dtypes[column] in ("float", "double")
        return f"nanvl(`{column}`, NULL)" if is_float else f"`{column}`"

    return df.withColumns(
        {
            name: F.expr(f"nullif(string({nan_to_null_expr(name)}), '')")
            for name in columns
        }
    )
