"""Initialization of the state tables."""

from leadmill.schemas import EXPORT_MANIFEST, STATE_TABLES
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Store


def create_state(store: Store, seed: Inputs | None = None) -> None:
    """Create any missing state tables, from the ``seed`` table of the same name if present, otherwise empty.

    Seed tables are registered in place rather than copied, so they must not be moved or modified.
    """
    with store.transaction() as state:
        for table in (*STATE_TABLES, EXPORT_MANIFEST):
            if not state.has(table) and seed is not None and seed.has(table):
                state.register(table, "seed", seed.path(table))
            state.create(table)
