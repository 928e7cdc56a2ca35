"""Declared schemas of the input tables and the state tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types and constraints.

    An ``outbound`` table is written for the clients of the external services.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    outbound: bool = False
    file_format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match this schema; missing columns become null."""
        input_columns = set(df.columns)
        exprs = {
            column: f"`{column}`" if column in input_columns else "NULL"
            for column in self.types
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(1).select().limit(0))


POSTINGS = Table(
    "postings",
    {
        "seq": "bigint",
        "scraped_at": "timestamp",
        "search_role": "string",
        "site": "string",
        "result_pos": "bigint",
        "company": "string",
        "title": "string",
        "job_url": "string",
        "location": "string",
        "country": "string",
        "posted_at": "timestamp",
        "company_site": "string",
    },
    key=("seq",),
    required=("seq", "scraped_at", "result_pos"),
)

COMPANIES = Table(
    "companies",
    {
        "id": "bigint",
        "name": "string",
        "normalized_key": "string",
        "domain": "string",
        "employee_count": "int",
        "industry": "string",
        "passed_lookup": "string",
        "rejection_reason": "string",
        "contacts_discovered_at": "timestamp",
        "first_seen_at": "timestamp",
        "last_looked_up_at": "timestamp",
    },
    key=("id",),
    unique=("normalized_key",),
    required=("id", "name", "normalized_key", "first_seen_at"),
)

JOBS = Table(
    "jobs",
    {
        "id": "bigint",
        "company_id": "bigint",
        "title": "string",
        "url": "string",
        "location": "string",
        "source": "string",
        "search_role": "string",
        "run_timestamp": "timestamp",
    },
    key=("id",),
    required=("id", "company_id", "run_timestamp"),
)

CONTACTS = Table(
    "contacts",
    {
        "id": "bigint",
        "company_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "title": "string",
        "email": "string",
        "email_status": "string",
        "email_source": "string",
        "verified_at": "timestamp",
        "synced_at": "timestamp",
        "external_lead_id": "string",
        "created_at": "timestamp",
    },
    key=("id",),
    unique=("company_id", "email"),
    required=("id", "company_id", "created_at"),
)

RUN_COUNTERS = (
    "jobs_scraped",
    "companies_new",
    "companies_cached_yes",
    "companies_cached_no",
    "contacts_found",
    "contacts_verified_ok",
    "contacts_synced",
)

RUNS = Table(
    "runs",
    {
        "id": "bigint",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        **dict.fromkeys(RUN_COUNTERS, "bigint"),
        "error": "string",
    },
    key=("id",),
    required=("id", "started_at"),
)

STATE_TABLES = (COMPANIES, JOBS, CONTACTS, RUNS)

ENRICHMENT_RESPONSES = Table(
    "enrichment_responses",
    {
        "response_id": "bigint",
        "request_key": "string",
        "stop_reason": "string",
        "content": "array<struct<type:string,text:string>>",
        "error": "string",
        "received_at": "timestamp",
    },
)

FINDER_RESPONSES = Table(
    "finder_responses",
    {
        "response_id": "bigint",
        "lookup_type": "string",
        "lookup_value": "string",
        "category": "string",
        "email_status": "string",
        "valid_email": "string",
        "person_full_name": "string",
        "person_job_title": "string",
        "error": "string",
        "received_at": "timestamp",
    },
)

VERIFICATIONS = Table(
    "verifications",
    {
        "response_id": "bigint",
        "email": "string",
        "result": "string",
        "error": "string",
        "received_at": "timestamp",
    },
)

EXPORT_MANIFEST = Table(
    "export_manifest",
    {"run_id": "bigint", "batch_no": "bigint", "idx": "bigint", "contact_id": "bigint"},
    key=("run_id", "batch_no", "idx"),
    outbound=True,
)

EXPORT_ACKS = Table(
    "export_acks",
    {
        "run_id": "bigint",
        "batch_no": "bigint",
        "created_leads": "array<struct<index:int,id:string>>",
        "skipped_count": "int",
        "duplicated_leads": "int",
        "error": "string",
        "received_at": "timestamp",
    },
)

# The scraper's completion marker for each scrape day, with the number of postings it wrote.
SCRAPE_ENDS = Table("scrape_ends", {"scrape_day": "date", "posting_count": "bigint"})

KNOWN_EMAILS = Table("known_emails", {"email": "string"})

NAME_REVIEWS = Table(
    "name_reviews",
    {
        "review_id": "bigint",
        "name_a": "string",
        "name_b": "string",
        "same_company": "boolean",
        "reviewed_at": "timestamp",
    },
)

BLOCKED_DOMAINS = Table("blocked_domains", {"domain": "string"})

ENRICHMENT_REQUESTS = Table(
    "enrichment_requests",
    {
        "company_id": "bigint",
        "name": "string",
        "request_key": "string",
        "answered": "boolean",
    },
    outbound=True,
)

FINDER_REQUESTS = Table(
    "finder_requests",
    {
        "company_id": "bigint",
        "first_seen_at": "timestamp",
        "lookup_type": "string",
        "lookup_value": "string",
        "categories": "array<string>",
        "answered": "boolean",
    },
    outbound=True,
)

VERIFIER_REQUESTS = Table(
    "verifier_requests", {"email": "string", "answered": "boolean"}, outbound=True
)

EXPORT_PAYLOADS = Table(
    "export_payloads", {"payload": "string"}, outbound=True, file_format="text"
)

OUTSTANDING_REQUESTS = Table(
    "outstanding_requests",
    {
        "service": "string",
        "request_type": "string",
        "request_value": "string",
        "name": "string",
        "is_retry": "boolean",
        "waiting_companies": "bigint",
        "first_company_id": "bigint",
    },
    outbound=True,
)

# The name variant used in each company's latest lookup that returned no verdict.
OPEN_LOOKUPS = Table(
    "open_lookups",
    {"company_id": "bigint", "name": "string", "request_key": "string"},
    key=("company_id",),
)

# The digest distinguishes a batch's real ack from a spurious one received before the batch was sent.
APPLIED_ACKS = Table(
    "applied_acks", {"run_id": "bigint", "batch_no": "bigint", "digest": "bigint"}
)

# The scheduled run that processed each posting. The last three columns are null if it was dropped.
TAKEN_POSTINGS = Table(
    "taken_postings",
    {
        "seq": "bigint",
        "run_id": "bigint",
        "company_id": "bigint",
        "status": "string",
        "job_id": "bigint",
    },
)

TAKEN_DAYS = Table(
    "taken_days",
    {
        "scrape_day": "date",
        **dict.fromkeys(("run_id", "postings", "last_seq", "digest"), "bigint"),
    },
)

FINISHED_FILES = Table("finished_files", {"file_id": "bigint"}, key=("file_id",))

REGISTRY_SIGNATURES = Table(
    "registry_signatures",
    {
        "company_id": "bigint",
        "key": "string",
        "size": "int",
        "mask": "bigint",
        "signatures": "array<struct<budget:int,bucket:bigint>>",
    },
)

# Parquet statistics on scrape_day enable data skipping. A part without the column is fully scanned.
STAGED_POSTINGS = Table("staged_postings", {**POSTINGS.types, "scrape_day": "date"})

LATE_POSTINGS = Table("late_postings", POSTINGS.types)

CONTACT_SEARCHES = Table(
    "contact_searches",
    {
        "company_id": "bigint",
        "tried_at": "timestamp",
        "outcome": "string",
        "email": "string",
        "verifier_status": "string",
        "contact_id": "bigint",
    },
)

# The response applied to each company or contact that a stream has updated. This lets a later
# response take precedence, while rows resolved by any other process are left unchanged.
STREAMED_VERDICTS = Table(
    "streamed_verdicts",
    {
        "company_id": "bigint",
        "received_at": "timestamp",
        "response_id": "bigint",
        "passed_lookup": "string",
        "rejection_reason": "string",
        "employee_count": "int",
        "industry": "string",
        "last_domain": "struct<received_at:timestamp,response_id:bigint,domain:string>",
    },
    key=("company_id",),
)

STREAMED_RECEIPTS = Table(
    "streamed_receipts",
    {
        "contact_id": "bigint",
        "run_id": "bigint",
        "batch_no": "bigint",
        "entry_pos": "int",
        "lead_id": "string",
        "received_at": "timestamp",
    },
    key=("contact_id",),
)

HIRING_ALERTS = Table(
    "hiring_alerts",
    {
        "seq": "bigint",
        "company_id": "bigint",
        "company_name": "string",
        "score": "double",
        "title": "string",
        "job_url": "string",
        "search_role": "string",
    },
)

ADVERT_HISTORY = Table(
    "advert_history",
    {
        "id": "bigint",
        "company_id": "bigint",
        "url": "string",
        "title": "string",
        "location": "string",
        "first_seen_at": "timestamp",
        "last_seen_at": "timestamp",
        "sightings": "bigint",
    },
)
