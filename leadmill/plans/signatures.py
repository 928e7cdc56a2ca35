"""Persist the registry's blocking signatures so that runs do not recompute them for every key.

Company keys are immutable and ids are never reused. A single watermark, the last id with signatures,
therefore identifies the companies missing from the table, regardless of which job added them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import Settings
from leadmill.operators.blocking import sign_keys
from leadmill.operators.numbering import get_max_id
from leadmill.parallel import repartition_if_small
from leadmill.plans.ids import last_issued
from leadmill.schemas import COMPANIES, REGISTRY_SIGNATURES
from leadmill.sources.store import Store, Transaction

# Each run appends a part. Above this limit the parts are compacted into one, without recomputing signatures.
MAX_PARTS = 32

_CHECKPOINT_KEY = "signatures"


def sign_registry(store: Store, settings: Settings = Settings()) -> None:
    """Precompute and store the signatures of the registry keys ahead of the first run."""
    with store.transaction() as state:
        current_signatures(state, settings.match_threshold)


def current_signatures(
    state: Transaction, threshold: int, arriving: DataFrame | None = None
) -> DataFrame:
    """Compute signatures for the companies added since the last call, and return the full table.

    Stored signatures remain valid for any stricter threshold; only a looser one triggers a full rebuild.
    Pass ``arriving`` to include companies that this transaction is about to insert.
    """
    checkpoint = state.marks.get(_CHECKPOINT_KEY)
    last_id = last_issued(state, COMPANIES)
    companies = state.read(COMPANIES)
    needs_rebuild = checkpoint is None or threshold < checkpoint["threshold"]
    if not needs_rebuild and last_id <= checkpoint["last_id"]:
        # Every stored company already has signatures, so skip the registry scan.
        companies = companies.limit(0)
    if arriving is not None:
        last_id = max(last_id, get_max_id(arriving, last_id))
        companies = companies.unionByName(arriving)
    keys = companies.selectExpr("id AS company_id", "normalized_key AS key")
    if needs_rebuild:
        checkpoint = {"threshold": threshold}
        state.replace(
            REGISTRY_SIGNATURES, sign_keys(repartition_if_small(keys), threshold)
        )
    elif last_id > checkpoint["last_id"]:
        new_keys = keys.filter(F.col("company_id") > checkpoint["last_id"])
        state.append(REGISTRY_SIGNATURES, sign_keys(new_keys, checkpoint["threshold"]))
        if len(state.folders(REGISTRY_SIGNATURES)) > MAX_PARTS:
            state.replace(REGISTRY_SIGNATURES, state.read(REGISTRY_SIGNATURES))
    state.marks[_CHECKPOINT_KEY] = {**checkpoint, "last_id": last_id}
    return state.read(REGISTRY_SIGNATURES)
