"""Bulk validation of primary key, unique, foreign key, not-null and check constraints.

Each row is expanded into *constraint entries*, each of which either owns or references a key. A
row owns its id and its unique value, and references its company's id. A key is in violation if it
has several owners or none, so a single aggregation checks every constraint on every table.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.operators.relational import skew_join, union_all
from leadmill.operators.sieve import prefilter_by_keys
from leadmill.schemas import COMPANIES, CONTACTS, JOBS, Table
from leadmill.scratch import materialize

# Tables whose company_id is a foreign key to companies.id.
COMPANY_CHILD_TABLES = (JOBS, CONTACTS)

_CONSTRAINT_KEY = ["kind", "number", "text"]


def integrity_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each violation's ``table_name``, ``row_id`` and ``rule_name``.

    ``tables`` must include the company registry.
    """
    entries = _build_constraint_entries(tables)
    invalid_keys = (
        entries.groupBy(_CONSTRAINT_KEY)
        .agg(F.count_if("owns").alias("owners"))
        .filter("owners <> 1")
    )
    return (
        entries.join(materialize(invalid_keys, "disputed"), _CONSTRAINT_KEY)
        .filter("owns OR owners = 0")
        .select("table_name", "row_id", "rule_name")
        .distinct()
    )


def find_new_violations(
    before: Mapping[Table, DataFrame],
    after: Mapping[Table, DataFrame] | None = None,
    written: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Return the ids and unique values that have more violating rows in ``after`` than in ``before``.

    If nothing was deleted, pass the ``written`` rows. Only their keys can have new violations, so
    almost all other entries are filtered out before the shuffle.

    If ``after`` is omitted, written companies are treated as upserts by id and all other written
    rows as appends. One scan of each stored table then covers both versions.
    """
    if after is None and written is None:
        raise ValueError(
            "Pass the tables after the change, the rows that were written, or both."
        )

    def violation_count_expr(version: str) -> str:
        owner_count = f"count_if(made_{version} AND owns)"
        entry_count = f"count_if(made_{version})"
        return f"CASE {owner_count} WHEN 0 THEN {entry_count} WHEN 1 THEN 0 ELSE {owner_count} END AS {version}"

    def filter_affected(entries: DataFrame) -> DataFrame:
        if written is None:
            return entries
        # No foreign key references jobs or contacts, so their keys can only conflict within their own table.
        unscanned_tables = [
            table.name
            for table in COMPANY_CHILD_TABLES
            if table not in (after or before)
        ]
        written_entries = _build_constraint_entries(written).filter(
            ~(F.col("owns") & F.col("table_name").isin(unscanned_tables))
        )
        key_hash = F.xxhash64(*_CONSTRAINT_KEY).alias("subject")
        return prefilter_by_keys(
            entries.select("*", key_hash), written_entries.select(key_hash)
        )

    def build_existing_entries(table: Table) -> DataFrame:
        entries = filter_affected(
            _build_constraint_entries({table: before[table]})
        ).withColumn("made_before", F.lit(True))
        if after is None and table is COMPANIES and table in written:
            replaced_ids = (
                written[table]
                .selectExpr("id AS row_id", "false AS made_after")
                .distinct()
            )
            return skew_join(entries, replaced_ids, ["row_id"]).fillna(
                {"made_after": True}
            )
        return entries.withColumn("made_after", F.lit(after is None))

    new_entries = (
        _build_constraint_entries(written)
        if after is None
        else filter_affected(_build_constraint_entries(after))
    )
    entries = union_all(
        [
            *map(build_existing_entries, before),
            new_entries.withColumn("made_after", F.lit(True)),
        ]
    )
    violation_counts = (
        F.expr(violation_count_expr(version)) for version in ("before", "after")
    )
    return (
        entries.groupBy(_CONSTRAINT_KEY).agg(*violation_counts).filter("after > before")
    )


def _build_constraint_entries(tables: Mapping[Table, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            "id AS row_id",
            f"inline(array({', '.join(_constraint_entry_exprs(table))}))",
        ).filter("made")
        for table, df in tables.items()
    )


def _constraint_entry_exprs(table: Table) -> Iterator[str]:
    def entry_expr(
        rule: str,
        condition: str,
        is_owner: bool,
        kind: str,
        numeric_key: str,
        text_key: str = "''",
    ) -> str:
        return (
            f"struct('{rule}' AS rule_name, {condition} AS made, {is_owner} AS owns, '{kind}' AS kind,"
            f" coalesce({numeric_key}, 0L) AS number, {text_key} AS text)"
        )

    yield entry_expr("primary_key", "id IS NOT NULL", True, f"{table.name}.id", "id")
    if table.unique:
        *scope_cols, text_col = table.unique
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in table.unique)
        yield entry_expr(
            "unique",
            all_not_null,
            True,
            f"{table.name}.{text_col}",
            scope_cols[0] if scope_cols else "0",
            text_col,
        )
    if table in COMPANY_CHILD_TABLES:
        yield entry_expr(
            "foreign_key", "company_id IS NOT NULL", False, "companies.id", "company_id"
        )
    # Row-level violations are encoded as references to a key that has no owner.
    any_required_null = " OR ".join(f"{column} IS NULL" for column in table.required)
    yield entry_expr(
        "not_null", any_required_null, False, f"null in {table.name}", "id"
    )
    if table is COMPANIES:
        yield entry_expr(
            "check",
            "passed_lookup NOT IN ('yes', 'no')",
            False,
            "unknown verdict",
            "id",
        )
