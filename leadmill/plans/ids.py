"""High-water marks that prevent id reuse.

Manifests, requests and downstream copies of the registry still reference a row after it is deleted.
If a new row reused its id, their responses would be applied to the wrong company or contact. The
state therefore keeps a high-water mark for each table, which deletions never lower.
"""

from functools import partial

from pyspark.sql import functions as F

from leadmill.operators.numbering import get_max_id
from leadmill.parallel import run_concurrently
from leadmill.schemas import COMPANIES, CONTACTS, JOBS, Table
from leadmill.sources.store import Transaction

ID_WATERMARKS = {
    COMPANIES: "last_company_id",
    JOBS: "last_job_id",
    CONTACTS: "last_contact_id",
}


def last_issued(state: Transaction, table: Table) -> int:
    """Advance the table's watermark to the highest id it has ever held and return it (initially 0).

    Only ids above the previous watermark are read, so Parquet statistics can skip files that have none.
    """
    ids = state.keys(table)
    watermark = state.marks.get(ID_WATERMARKS[table])
    new_ids = ids if watermark is None else ids.filter(F.col("id") > watermark)
    last_id = state.marks[ID_WATERMARKS[table]] = get_max_id(new_ids, watermark or 0)
    return last_id


def update_id_watermarks(state: Transaction) -> None:
    """Update all id watermarks. A job must call this before deleting rows from the tracked tables."""
    run_concurrently(
        state.spark, *(partial(last_issued, state, table) for table in ID_WATERMARKS)
    )
