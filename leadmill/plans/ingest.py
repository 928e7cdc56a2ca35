"""Ingestion of raw search results into the postings table."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame

from leadmill.operators.postings import nameless_postings
from leadmill.schemas import POSTINGS, Table
from leadmill.sources.files import HadoopFileSystem
from leadmill.sources.landed import (
    REJECTED_LINES,
    CsvSet,
    read_csv_sources,
    read_search_partitions,
)
from leadmill.sources.store import Store

NAMELESS_POSTINGS = Table("nameless_postings", {**POSTINGS.types, "reason": "string"})


def ingest_search_folders(store: Store, folder: str, file_format: str = "json") -> None:
    """Load search results stored as one folder per search. Reloading ``folder`` overwrites its previous load."""
    _load(store, [folder], read_search_partitions(store.spark, folder, file_format))


def ingest_csv_sets(store: Store, sources: Sequence[CsvSet]) -> None:
    """Load the job boards' CSV files. Reloading the same sources overwrites their previous load."""
    _load(
        store,
        [source.folder for source in sources],
        read_csv_sources(store.spark, sources),
    )


def _load(store: Store, source_paths: Sequence[str], raw_postings: DataFrame) -> None:
    """Split the input into valid rows and rejected lines in a single scan, and publish both."""
    locations = sorted(
        HadoopFileSystem(store.spark, path).absolute(path) for path in source_paths
    )
    part_name = f"load-{sha256(repr(locations).encode()).hexdigest()[:16]}"
    with store.transaction() as state:
        folder = state.new_folder(POSTINGS, part_name)
        raw_postings.selectExpr("*", "problem IS NULL AS good").write.partitionBy(
            "good"
        ).parquet(folder)
        fs = HadoopFileSystem(store.spark, folder)
        for table, partition_dir in (
            (POSTINGS, "good=true"),
            (REJECTED_LINES, "good=false"),
        ):
            if fs.exists(f"{folder}/{partition_dir}"):
                state.register(table, part_name, f"{folder}/{partition_dir}")
            else:
                state.remove_part(table, part_name)


def quarantine_nameless(store: Store, postings: DataFrame) -> None:
    """Quarantine postings that have no usable employer name, along with the rejection reason."""
    with store.transaction() as state:
        state.replace(NAMELESS_POSTINGS, nameless_postings(postings))
