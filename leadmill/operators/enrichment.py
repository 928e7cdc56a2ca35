"""Company enrichment: build the lookup queue, parse the responses and compute verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.config import EXCLUDED_KINDS, MAX_EMPLOYEES
from leadmill.functions import json_records as json
from leadmill.functions.rows import pushdown_barrier
from leadmill.operators.domains import Blocklist, clean_domains
from leadmill.operators.matching import NEEDS_LOOKUP
from leadmill.operators.relational import skew_join, first_per_group, last_per
from leadmill.parallel import repartition_if_small

EXCLUSION_FLAGS = tuple(f"is_{kind}" for kind in EXCLUDED_KINDS)
VERDICT_COLUMNS = (
    "passed_lookup",
    "rejection_reason",
    "employee_count",
    "industry",
    "domain",
)

_RESPONSE_COLUMNS = ("response_id", "request_key", "received_at")
_PARSED_BYTES_PER_CORE = 128 * 2**20


def enrichment_queue(resolved: DataFrame) -> DataFrame:
    """Return one row per new or pending company in a run, using the name from its first posting."""
    needs_lookup = resolved.filter(NEEDS_LOOKUP).selectExpr(
        "company_id", "seq AS first_seq", "status", "name", "name_key AS request_key"
    )
    return first_per_group(
        needs_lookup, ["company_id"], ["first_seq"], survivors=F.count("*")
    )


def _extract_first_texts(responses: DataFrame) -> DataFrame:
    """Extract each response's first ``text`` block, with a ``failure`` reason if it is unusable."""
    first_text = "get(filter(content, block -> block.type = 'text'), 0).text"
    return responses.selectExpr(
        *_RESPONSE_COLUMNS,
        f"""CASE
            WHEN error IS NOT NULL THEN 'error'
            WHEN stop_reason = 'pause_turn' THEN 'paused'
            WHEN stop_reason = 'refusal' THEN 'refused'
            WHEN coalesce({first_text}, '') = '' THEN 'no_text'
        END AS failure""",
        f"{first_text} AS text",
    )


def _extract_all_texts(responses: DataFrame) -> DataFrame:
    return _extract_first_texts(repartition_if_small(responses, _PARSED_BYTES_PER_CORE))


def _parse_json_members(texts: DataFrame) -> DataFrame:
    """Parse the output of ``_extract_first_texts`` into a ``status`` and JSON ``members``."""
    members = json.json_members(F.expr("CASE WHEN failure IS NULL THEN text END"))
    return texts.select(
        *_RESPONSE_COLUMNS, "failure", pushdown_barrier(members).alias("members")
    ).selectExpr(
        *_RESPONSE_COLUMNS,
        "coalesce(failure, if(size(members) > 0, 'ok', 'no_record')) AS status",
        "members",
    )


def parse_records(responses: DataFrame) -> DataFrame:
    """Parse each response into a typed record, or nulls and a failure ``status``. Keeps duplicates."""
    return _records(_extract_all_texts(responses))


def _records(texts: DataFrame) -> DataFrame:
    is_parsed = F.expr("status = 'ok'")

    def get_token(name: str) -> Column:
        return json.get_member("members", name)

    return _parse_json_members(texts).select(
        *_RESPONSE_COLUMNS,
        "status",
        json.as_integer(get_token("employee_count")).alias("employee_count"),
        json.as_string(get_token("industry")).alias("industry"),
        json.as_string(get_token("domain")).alias("domain"),
        *(
            F.when(is_parsed, json.as_flag(get_token(flag))).alias(flag)
            for flag in EXCLUSION_FLAGS
        ),
    )


def parse_latest_records(responses: DataFrame) -> DataFrame:
    """Parse only the latest response for each ``request_key``, even if that response failed."""
    texts = repartition_if_small(
        _extract_first_texts(responses), _PARSED_BYTES_PER_CORE, by=["request_key"]
    )
    return _records(last_per(texts, ["request_key"], ["received_at", "response_id"]))


def find_schema_violations(responses: DataFrame) -> DataFrame:
    """Return the missing, wrongly typed and unexpected JSON members of parseable responses."""

    def check_member(name: str, has_valid_type: Column) -> Column:
        is_missing = ~F.array_contains("names", name)
        violation = F.when(is_missing, "missing").when(
            ~has_valid_type.eqNullSafe(True), "wrong_type"
        )
        return F.struct(F.lit(name).alias("member_name"), violation.alias("problem"))

    employee_count, industry, domain = (
        json.get_member("members", name)
        for name in ("employee_count", "industry", "domain")
    )
    type_checks = {
        "employee_count": employee_count.isNull() | json.is_integer(employee_count),
        "industry": json.is_string(industry),
        "domain": domain.isNull() | json.is_string(domain),
        **{
            flag: json.is_boolean(json.get_member("members", flag))
            for flag in EXCLUSION_FLAGS
        },
    }
    unexpected = F.transform(
        F.array_except("names", F.lit(list(type_checks))),
        lambda name: F.struct(
            name.alias("member_name"), F.lit("unexpected").alias("problem")
        ),
    )
    check_results = F.array(
        *(check_member(name, check) for name, check in type_checks.items())
    )
    return (
        _parse_json_members(_extract_all_texts(responses))
        .filter("status = 'ok'")
        .withColumn(
            "names", F.transform("members", lambda entry: json.as_string(entry["key"]))
        )
        .select(
            "response_id", "request_key", F.inline(F.concat(check_results, unexpected))
        )
        .filter("problem IS NOT NULL")
        .distinct()
    )


def rejection_reason(max_employees: Column | int = MAX_EMPLOYEES) -> Column:
    """Return why a parsed record is rejected, checking size before kind, or null if it qualifies."""
    employee_count = F.col("employee_count")
    reason = F.when(employee_count.isNull(), "size_unknown").when(
        employee_count > max_employees, "too_large"
    )
    for kind, flag in zip(EXCLUDED_KINDS, EXCLUSION_FLAGS):
        reason = reason.when(F.col(flag), kind)
    return reason


def compute_verdicts(
    records: DataFrame, max_employees: int = MAX_EMPLOYEES
) -> DataFrame:
    """Compute each record's ``VERDICT_COLUMNS``, with the raw domain. All are null if it failed."""
    reason = F.when(F.expr("status = 'ok'"), rejection_reason(max_employees))
    return records.withColumn("rejection_reason", reason).selectExpr(
        *_RESPONSE_COLUMNS,
        "CASE WHEN status = 'ok' THEN if(rejection_reason IS NULL, 'yes', 'no') END"
        " AS passed_lookup",
        "rejection_reason",
        "try_cast(employee_count AS int) AS employee_count",
        "nullif(industry, '') AS industry",
        "domain",
    )


def compute_clean_verdicts(
    records: DataFrame, blocklist: Blocklist, max_employees: int = MAX_EMPLOYEES
) -> DataFrame:
    """Run ``compute_verdicts`` and clean the domains so the verdicts are ready to store."""
    return clean_domains(
        compute_verdicts(records, max_employees), "domain", blocklist
    ).drop("domain_status")


def join_verdicts(
    df: DataFrame, verdicts: DataFrame, key: str = "request_key"
) -> DataFrame:
    """Add the ``VERDICT_COLUMNS`` and a ``lookup_status`` by exact match on ``key``."""
    lookup = verdicts.selectExpr(
        f"request_key AS `{key}`",
        "if(passed_lookup IS NULL, 'failed', 'judged') AS lookup_status",
        *VERDICT_COLUMNS,
    )
    return skew_join(df, lookup, [key]).fillna({"lookup_status": "no_reply"})


def verdict_drift(companies: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Find companies whose cached verdict or rejection reason differs from a newer response."""
    cached_verdicts = companies.selectExpr(
        "normalized_key AS request_key",
        "last_looked_up_at",
        "id AS company_id",
        "lower(passed_lookup) AS old_verdict",
        "rejection_reason AS old_reason",
        "employee_count AS old_count",
    ).filter("old_verdict IN ('yes', 'no')")
    new_verdicts = verdicts.filter("passed_lookup IS NOT NULL").selectExpr(
        "request_key",
        "received_at",
        "passed_lookup AS new_verdict",
        "rejection_reason AS new_reason",
        "employee_count AS new_count",
        "response_id",
    )
    return (
        skew_join(cached_verdicts, new_verdicts, ["request_key"], "inner")
        .filter("last_looked_up_at IS NULL OR received_at > last_looked_up_at")
        .filter("old_verdict <> new_verdict OR old_reason IS DISTINCT FROM new_reason")
        .drop("request_key", "last_looked_up_at", "received_at")
    )
