"""Streaming jobs over service responses. Each returns a writer for ``run_stream``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadmill.config import Settings
from leadmill.functions.times import DAY_MICROS, HOUR_MICROS, micros_between
from leadmill.operators import acks, contacts, discovery, enrichment, registry
from leadmill.operators.domains import Blocklist
from leadmill.operators.relational import last_per, union_all
from leadmill.schemas import (
    COMPANIES,
    CONTACTS,
    EXPORT_MANIFEST,
    STREAMED_RECEIPTS,
    STREAMED_VERDICTS,
    Table,
)
from leadmill.scratch import materialize
from leadmill.sources.store import Store, Transaction
from leadmill.streaming.sink import build_store_writer

CONFIRMED_CANDIDATES = Table(
    "confirmed_candidates",
    {
        "finder_id": "bigint",
        "verification_id": "bigint",
        "email": "string",
        "lookup_type": "string",
        "lookup_value": "string",
        "found_at": "timestamp",
        "verified_at": "timestamp",
    },
)


def merge_verdicts(
    store: Store,
    enrichment_responses: DataFrame,
    blocklist: Blocklist,
    settings: Settings = Settings(),
) -> DataStreamWriter:
    """Update pending companies with the verdict of their latest valid response, regardless of arrival order."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame, _batch_no: int) -> None:
        companies = txn.read(COMPANIES)
        stored_verdicts = txn.read(STREAMED_VERDICTS)
        records = enrichment.parse_records(batch_df).filter("status = 'ok'")
        verdicts = enrichment.compute_clean_verdicts(
            records, blocklist, settings.max_employees
        ).selectExpr(
            "* EXCEPT (domain)",
            "CASE WHEN domain IS NOT NULL THEN struct(received_at, response_id, domain) END"
            " AS last_domain",
        )
        targets = _filter_updatable_rows(
            companies, "passed_lookup IS NULL", stored_verdicts.select("company_id")
        )
        new_verdicts = materialize(
            targets.selectExpr("id AS company_id", "normalized_key AS request_key")
            .join(_get_latest_verdicts(verdicts, "request_key"), "request_key")
            .drop("request_key"),
            "verdicts",
        )
        previous_verdicts = stored_verdicts.join(
            new_verdicts, "company_id", "left_semi"
        )
        latest_verdicts = txn.upsert(
            STREAMED_VERDICTS,
            _get_latest_verdicts(
                union_all([previous_verdicts, new_verdicts]), "company_id"
            ),
        ).selectExpr("*", "last_domain.domain", "received_at AS looked_up_at")
        affected_companies = companies.join(
            latest_verdicts.selectExpr("company_id AS id"), "id", "left_semi"
        )
        txn.upsert(
            COMPANIES, registry.apply_verdicts(affected_companies, latest_verdicts)
        )

    return build_store_writer(enrichment_responses, store, "verdicts", upsert_batch)


def _get_latest_verdicts(verdicts: DataFrame, key: str) -> DataFrame:
    """Return the latest verdict per ``key``, with the latest non-null domain for that key."""
    latest = last_per(
        verdicts, [key], ["received_at", "response_id"], newest=F.max("last_domain")
    )
    return latest.selectExpr("* EXCEPT (last_domain, newest)", "newest AS last_domain")


def sync_acknowledged(store: Store, export_acks: DataFrame) -> DataStreamWriter:
    """Mark contacts as synced as their acknowledgements arrive, using the most recently sent lead."""

    def upsert_batch(txn: Transaction, batch_df: DataFrame, _batch_no: int) -> None:
        stored_contacts = txn.read(CONTACTS)
        stored_receipts = txn.read(STREAMED_RECEIPTS)
        targets = _filter_updatable_rows(
            stored_contacts, "synced_at IS NULL", stored_receipts.select("contact_id")
        )
        entries = acks.reconcile_acks(txn.read(EXPORT_MANIFEST), batch_df)
        new_entries = materialize(
            entries.join(
                targets.selectExpr("id AS contact_id"), "contact_id", "left_semi"
            ),
            "entries",
        )
        previous_entries = stored_receipts.join(
            new_entries.select("contact_id").distinct(), "contact_id", "left_semi"
        )
        latest = txn.upsert(
            STREAMED_RECEIPTS,
            acks.get_latest_entries(union_all([previous_entries, new_entries])),
        )
        affected_contacts = stored_contacts.join(
            latest.selectExpr("contact_id AS id"), "id", "left_semi"
        )
        receipts = latest.withColumnRenamed("received_at", "synced_at")
        txn.upsert(CONTACTS, contacts.mark_synced(affected_contacts, receipts))

    return build_store_writer(export_acks, store, "acks", upsert_batch)


def _filter_updatable_rows(
    df: DataFrame, pending_condition: str, streamed_ids: DataFrame
) -> DataFrame:
    """Return the rows a stream may update: those matching ``pending_condition`` or that it updated earlier."""
    streamed_flags = streamed_ids.toDF("id").withColumn("streamed", F.lit(True))
    return df.join(streamed_flags, "id", "left").filter(
        f"{pending_condition} OR streamed"
    )


def confirm_candidates(
    store: Store,
    finder_responses: DataFrame,
    verifications: DataFrame,
    within_hours: int = 24,
    lanes: int = 4,
) -> DataStreamWriter:
    """Append to ``CONFIRMED_CANDIDATES`` each email verified within ``within_hours`` of being found.

    Each stream must arrive in UTC day order, so that a one-day watermark drops no rows. The watermark
    and the join's time bound let Spark evict state for both sides after a few days. The join key includes
    the verification day, which spreads a hot email address in a long backlog over many tasks.
    Within a day, candidates are salted by id into ``lanes`` buckets and each verification is replicated
    to every bucket. ``lanes`` must not change while the stream's checkpoint is in use.
    """

    def deduplicate(
        responses: DataFrame, id_col: str, time_col: str, *columns: str
    ) -> DataFrame:
        watermarked = responses.select(
            "response_id", "received_at", *columns
        ).withWatermark("received_at", "1 day")
        return watermarked.dropDuplicates(["response_id", "received_at"]).toDF(
            id_col, time_col, *columns
        )

    def epoch_day_sql(time_col: str, offset_hours: int = 0) -> str:
        return (
            f"(unix_micros({time_col}) + {offset_hours * HOUR_MICROS}) div {DAY_MICROS}"
        )

    candidates = discovery.candidates(finder_responses)
    found = deduplicate(
        candidates, "finder_id", "found_at", "email", *discovery.REQUEST_KEY
    ).selectExpr(
        "*",
        f"explode(sequence({epoch_day_sql('found_at')}, {epoch_day_sql('found_at', within_hours)})) AS due_day",
        f"pmod(hash(finder_id), {lanes}) AS lane",
    )
    accepted = verifications.filter(discovery.verifier_status() == "ok")
    confirmed = deduplicate(
        accepted, "verification_id", "verified_at", "email"
    ).selectExpr(
        "* EXCEPT (email)",
        "email AS confirmed_email",
        f"{epoch_day_sql('verified_at')} AS confirmed_day",
        f"explode(sequence(0, {lanes - 1})) AS confirmed_lane",
    )
    # Spark bounds its state by the interval, which a daylight-saving change can shorten by an
    # hour. Pad the interval by one hour and apply the exact limit to elapsed time after the join.
    join_condition = F.expr(
        "email = confirmed_email AND due_day = confirmed_day AND lane = confirmed_lane"
        f" AND verified_at >= found_at AND verified_at <= found_at + INTERVAL {within_hours + 1} HOURS"
    )
    within_time_limit = (
        micros_between("found_at", "verified_at") <= within_hours * HOUR_MICROS
    )

    def append_batch(txn: Transaction, batch_df: DataFrame, batch_no: int) -> None:
        txn.put(
            CONFIRMED_CANDIDATES,
            f"batch-{batch_no}",
            batch_df.filter(within_time_limit),
        )

    return build_store_writer(
        found.join(confirmed, join_condition),
        store,
        "confirmed_candidates",
        append_batch,
    )
