"""Helpers for trial runs, which write to a temporary store and leave the source tables unchanged."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from leadmill.plans.install import create_state
from leadmill.scratch import new_scratch_path
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Store

# Default timestamp for trial runs, fixed to keep the results deterministic.
TRIAL_RUN_TIME = datetime(2025, 6, 9, tzinfo=UTC)


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store that persists until the application exits."""
    return Store(spark, new_scratch_path(spark, "trial"))


def trial(spark: SparkSession, data_dir: str) -> tuple[Store, Inputs]:
    """Return a temporary store seeded from the state tables in ``data_dir``, and the inputs there."""
    store = create_temp_store(spark)
    inputs = Inputs(spark, data_dir)
    create_state(store, seed=inputs)
    return store, inputs
