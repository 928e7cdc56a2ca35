"""Company registry updates. Each operation accepts the full table or any subset of its rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.times import timestamp_literal
from leadmill.operators.enrichment import VERDICT_COLUMNS
from leadmill.operators.numbering import assign_ids, get_max_id
from leadmill.operators.relational import union_all
from leadmill.schemas import COMPANIES
from leadmill.scratch import materialize


def new_companies(resolved: DataFrame, run_time: datetime) -> DataFrame:
    """Build a pending company row to insert for each resolved posting with no registry match."""
    new_rows = resolved.filter("status = 'new'").selectExpr(
        "company_id AS id", "name", "name_key AS normalized_key"
    )
    return COMPANIES.conform(
        new_rows.withColumn("first_seen_at", timestamp_literal(run_time))
    )


def apply_verdicts(companies: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Merge in ``verdicts``, which must have ``looked_up_at`` and at most one row per ``company_id``.

    A verdict overwrites existing values, even with nulls, except that a null domain never replaces
    an existing one. Failed lookups are ignored so that the company stays pending.
    """
    updates = verdicts.filter("passed_lookup IS NOT NULL").selectExpr(
        "company_id AS id",
        f"struct({', '.join(VERDICT_COLUMNS)}, looked_up_at AS last_looked_up_at) AS verdict",
    )
    return apply_verdict_column(companies.join(updates, "id", "left"), "verdict").drop(
        "verdict"
    )


def apply_verdict_column(companies: DataFrame, verdict_col: str) -> DataFrame:
    """Like ``apply_verdicts``, but read each company's verdict from the struct column ``verdict_col``."""
    update_exprs = {
        column: f"if({verdict_col}.passed_lookup IS NULL, {column}, {verdict_col}.{column})"
        for column in (*VERDICT_COLUMNS, "last_looked_up_at")
    }
    update_exprs["domain"] = f"coalesce({verdict_col}.domain, domain)"
    return companies.selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in companies.columns)
    )


def mark_discovered(
    companies: DataFrame, searched: DataFrame, run_time: datetime
) -> DataFrame:
    """Set ``contacts_discovered_at`` for companies in ``searched``, removing them from the contact queue."""
    timestamps = (
        searched.selectExpr("company_id AS id")
        .distinct()
        .withColumn("stamp", timestamp_literal(run_time))
    )
    return (
        companies.join(timestamps, "id", "left")
        .withColumn(
            "contacts_discovered_at", F.coalesce("stamp", "contacts_discovered_at")
        )
        .drop("stamp")
    )


def upsert_companies(
    companies: DataFrame,
    incoming: DataFrame,
    run_time: datetime,
    last_id: int | None = None,
) -> DataFrame:
    """Upsert rows of ``seq``, ``name_key``, ``name`` and ``domain`` by exact key.

    Equivalent to applying the rows in ``seq`` order: keeps the latest name and the first non-null
    domain, so an existing domain is never overwritten. Adds ``upsert_action``. New ids start after
    ``last_id``, which is required if companies have ever been deleted.
    """
    last_id = get_max_id(companies) if last_id is None else last_id
    incoming_by_key = materialize(
        incoming.groupBy(F.col("name_key").alias("normalized_key")).agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("max_by(name, seq) AS new_name"),
            F.expr(
                "min_by(domain, CASE WHEN domain IS NOT NULL THEN seq END) AS new_domain"
            ),
        ),
        "incoming",
    )
    existing = companies.join(incoming_by_key, "normalized_key", "left").selectExpr(
        "*", "if(first_seq IS NULL, 'untouched', 'updated') AS upsert_action"
    )
    unmatched = incoming_by_key.join(companies, "normalized_key", "left_anti")
    inserted = assign_ids(unmatched, ["first_seq"], last_id).withColumns(
        {
            "first_seen_at": timestamp_literal(run_time),
            "upsert_action": F.lit("inserted"),
        }
    )
    return (
        union_all([existing, inserted])
        .withColumns(
            {
                "name": F.coalesce("new_name", "name"),
                "domain": F.coalesce("domain", "new_domain"),
            }
        )
        .select(*COMPANIES.columns, "upsert_action")
    )


def registry_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two registry snapshots, returning ``change_type``, ``changed_columns`` and both row versions."""
    compared_cols = sorted(set(COMPANIES.columns) - {"id"})
    changed_col_exprs = ", ".join(
        f"CASE WHEN before.{column} IS DISTINCT FROM after.{column} THEN '{column}' END"
        for column in compared_cols
    )
    old_rows = before.selectExpr("id AS company_id", "struct(*) AS before")
    new_rows = after.selectExpr("id AS company_id", "struct(*) AS after")
    return (
        old_rows.join(new_rows, "company_id", "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "company_id",
            "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete'"
            " ELSE 'update' END AS change_type",
            f"array_compact(array({changed_col_exprs})) AS changed_columns",
            "before",
            "after",
        )
    )
