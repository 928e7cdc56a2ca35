"""Validate employer domains, rejecting malformed values and job board hosts."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions.text import strip_and_lower
from leadmill.operators.relational import skew_join


class Blocklist:
    """Hosts that, along with their subdomains, are never valid employer domains.

    Lists of up to ``inline_limit`` hosts are inlined as literals. Longer lists use a join.
    """

    def __init__(self, domains: DataFrame, inline_limit: int = 1000) -> None:
        self._domains = domains.select("domain").dropna()
        self._inline_limit = inline_limit

    @cached_property
    def _inline(self) -> list[str] | None:
        hosts = [row.domain for row in self._domains.take(self._inline_limit + 1)]
        return hosts if len(hosts) <= self._inline_limit else None

    def flag(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``blocked``, true where ``column`` is a listed host or its subdomain, ignoring case."""
        parents = _parent_domains(column)
        if self._inline is not None:
            return df.withColumn(
                "blocked", F.exists(parents, lambda p: p.isin(self._inline))
            )
        blocked_hosts = (
            df.select(column)
            .distinct()
            .withColumn("parent", F.explode(parents))
            .join(self._domains.toDF("parent"), "parent", "left_semi")
            .selectExpr(f"`{column}`", "true AS blocked")
            .distinct()
        )
        return skew_join(df, blocked_hosts, [column]).select(*df.columns, "blocked")


def _parent_domains(column: str) -> Column:
    """Return an array of the lowercased host and all its parent domains."""
    host = f"lower(`{column}`)"
    label_count = f"length({host}) - length(replace({host}, '.')) + 1"
    return F.expr(
        f"transform(sequence(1, {label_count}), n -> substring_index({host}, '.', -n))"
    )


def check_domains(df: DataFrame, column: str, blocklist: Blocklist) -> DataFrame:
    """Add the ``domain_status`` of the raw ``column`` value, without parsing it as a URL."""
    return blocklist.flag(df, column).selectExpr(
        "* EXCEPT (blocked)",
        f"""CASE
            WHEN coalesce(`{column}`, '') = '' THEN 'empty'
            WHEN NOT contains(`{column}`, '.') THEN 'no_dot'
            WHEN contains(`{column}`, ' ') THEN 'has_space'
            WHEN blocked THEN 'blocked'
            ELSE 'ok'
        END AS domain_status""",
    )


def clean_domains(df: DataFrame, column: str, blocklist: Blocklist) -> DataFrame:
    """Set ``domain`` to the stripped, lowercased ``column``, or null if it fails validation."""
    validated = check_domains(
        df.withColumn("domain", strip_and_lower(column)), "domain", blocklist
    )
    return validated.withColumn(
        "domain", F.expr("CASE WHEN domain_status = 'ok' THEN domain END")
    )
