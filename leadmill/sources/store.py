"""Versioned state storage: plain Parquet directories tracked by a commit log.

Parquet supports neither row updates nor multi-table transactions, so a job writes new directories
and then commits one small manifest, ``_commits/<version>.json``, listing every table's directories.
Readers see all of a job's changes or none, and committed data is never overwritten.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.relational import last_per, union_all
from leadmill.operators.sieve import narrowed, repeated, apply_to_candidates
from leadmill.parallel import run_concurrently, exceeds_broadcast_threshold
from leadmill.schemas import Table
from leadmill.scratch import COMPRESSION, materialize
from leadmill.sources.files import HadoopFileSystem, ManagedDirectory

# Upserts are merged on read, and compacted into the base table once their count exceeds this limit.
MAX_UPSERTS = 16

_UNPARTITIONED = "whole"


class ConcurrentUpdateError(RuntimeError):
    """Another job committed first. This job's changes were rolled back, so it is safe to retry."""


class Snapshot:
    """The tables at one version, plus the progress markers that jobs record in ``marks``."""

    def __init__(self, spark: SparkSession, version: int, record: dict) -> None:
        self.spark = spark
        self.version = version
        self.marks: dict = record["marks"]
        self._tables: dict = record["tables"]

    def has(self, table: Table, part: str | None = None) -> bool:
        return table.name in self._tables and (
            part is None or bool(self.folders(table, part))
        )

    def folders(self, table: Table, part: str | None = None) -> list[str]:
        """Return the paths of all the table's parts, or only of ``part`` if given."""
        parts = self._tables.get(table.name, {}).get("parts", {})
        return [folder for name, folder in parts.items() if part in (None, name)]

    def read(
        self, table: Table, part: str | None = None, often: bool = False
    ) -> DataFrame:
        """Read the table with upserts merged in, or a single ``part`` as it was written.

        For a large table, only rows that upserts may have changed are shuffled. Set ``often`` for
        repeated reads: those rows are then merged eagerly and kept until the scratch scope ends.
        """
        base_df = self._scan(table, self.folders(table, part))
        upserts = self._tables.get(table.name, {}).get("upserts")
        if part is not None or not upserts:
            return base_df
        upserts_df = union_all(
            self._scan(table, [folder]).withColumn("upsert_no", F.lit(upsert_no))
            for upsert_no, folder in enumerate(upserts)
        )
        # Wrap the key in a struct so that comparisons are null-safe.
        key_expr = f"struct({', '.join(table.key)})"
        changed_keys_df = self._scan(table, upserts).selectExpr(
            f"{key_expr} AS whole_key"
        )
        if len(upserts) > 1:
            keep_latest = partial(last_per, group=table.key, order=["upsert_no"])
            upserts_df = apply_to_candidates(
                upserts_df, repeated(changed_keys_df), key_expr, keep_latest
            )

        def merge_upserts(df: DataFrame) -> DataFrame:
            unchanged_df = df.selectExpr("*", f"{key_expr} AS whole_key").join(
                changed_keys_df, "whole_key", "left_anti"
            )
            merged_df = union_all([unchanged_df, upserts_df]).select(*table.columns)
            return (
                materialize(merged_df, "updated")
                if often and exceeds_broadcast_threshold(merged_df)
                else merged_df
            )

        return apply_to_candidates(
            base_df, changed_keys_df, key_expr, merge_upserts, stored=often
        )

    def keys(self, table: Table) -> DataFrame:
        """Return the table's keys, possibly with duplicates. Upserts never remove keys, so no merge is needed."""
        upserts = self._tables.get(table.name, {}).get("upserts", ())
        return self._scan(table, [*self.folders(table), *upserts]).select(*table.key)

    def keys_written(self, table: Table, other: "Snapshot") -> DataFrame:
        """Return the keys in directories referenced by only one of two snapshots. No other key's rows can differ."""
        own_folders, other_folders = (
            {
                *snapshot.folders(table),
                *snapshot._tables.get(table.name, {}).get("upserts", ()),
            }
            for snapshot in (self, other)
        )
        return self._scan(table, sorted(own_folders ^ other_folders)).select(*table.key)

    def live_folders(self) -> list[str]:
        """Return every directory referenced by this version."""
        return [
            folder
            for entry in self._tables.values()
            for folder in (*entry["parts"].values(), *entry["upserts"])
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        return self.spark.read.load(folders, table.file_format, table.ddl)


class Transaction(Snapshot):
    """The uncommitted next version, with read-your-writes semantics."""

    def __init__(self, store: "Store", version: int, record: dict) -> None:
        super().__init__(store.spark, version, record)
        self._store = store
        self._written: list[ManagedDirectory] = []

    def create(self, table: Table) -> dict:
        """Create an empty table if it does not exist, and return its manifest entry."""
        return self._tables.setdefault(
            table.name, {"schema": table.ddl, "parts": {}, "upserts": []}
        )

    def put(self, table: Table, part: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a named part, replacing any part of that name. Return the written rows."""
        self.register(table, part, self._write(table, part, df))
        return self.read(table, part)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new part. Return the written rows."""
        return self.put(table, f"version-{self.version}-{len(self.folders(table))}", df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        folder = self._write(table, _UNPARTITIONED, df)
        self.create(table).update(parts={_UNPARTITIONED: folder}, upserts=[])

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert full rows, one per key, writing only those rows. Return the written rows."""
        folder = self._write(table, "upsert", df)
        upserts = self.create(table)["upserts"]
        upserts.append(folder)
        if len(upserts) > MAX_UPSERTS:
            self.replace(table, self.read(table))
        return self._scan(table, [folder])

    def delete(self, table: Table, key_expr: str, keys_df: DataFrame) -> bool:
        """Delete the rows whose ``key_expr`` value is in ``keys_df``. Return whether any were deleted.

        Only parts containing matching rows are rewritten, unless the table has upserts to compact.
        """

        def join_keys(df: DataFrame, how: str) -> DataFrame:
            return df.join(
                keys_df.toDF("deleted_value"),
                F.expr(f"{key_expr} = deleted_value"),
                how,
            )

        entry = self.create(table)
        parts = (
            [None] if entry["upserts"] or not entry["parts"] else list(entry["parts"])
        )
        parts_df = union_all(
            self.read(table, part).withColumn("part", F.lit(part)) for part in parts
        )
        to_delete_df = join_keys(narrowed(parts_df, keys_df, key_expr), "left_semi")
        affected_parts = to_delete_df.select("part").distinct().collect()
        for (part,) in affected_parts:
            remaining_df = apply_to_candidates(
                self.read(table, part),
                keys_df,
                key_expr,
                partial(join_keys, how="left_anti"),
            )
            if part is None:
                self.replace(table, remaining_df)
            else:
                self.put(table, part, remaining_df)
        return bool(affected_parts)

    def register(self, table: Table, part: str, folder: str) -> None:
        """Register an existing directory or file as a part of the table, without copying it."""
        self.create(table)["parts"][part] = folder

    def remove_part(self, table: Table, part: str) -> None:
        """Remove a part from the table if it exists. Its files are retained for earlier versions."""
        self.create(table)["parts"].pop(part, None)

    def new_folder(self, table: Table, label: str) -> str:
        """Return a new output path, which is deleted if the transaction fails."""
        root = self._store.output_root if table.outbound else self._store.root
        folder = ManagedDirectory(self.spark, f"{root}/{table.name}", label)
        self._written.append(folder)
        return folder.path

    def discard(self) -> None:
        for folder in self._written:
            folder.discard()

    def _write(self, table: Table, label: str, df: DataFrame) -> str:
        folder = self.new_folder(table, label)
        # Outbound tables have external consumers, so they use the session's compression codec.
        options = {} if table.outbound else {"compression": COMPRESSION}
        table.conform(df).write.save(folder, table.file_format, **options)
        return folder


class Store:
    """State tables under ``root``. Outbound tables go under ``output_root`` if one is given."""

    def __init__(
        self, spark: SparkSession, root: str, output_root: str | None = None
    ) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark, str(root))
        self.root = self._files.absolute(str(root))
        self.output_root = str(output_root or self.root)
        self._version = 0
        self._expected_version: int | None = None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        version = self._latest_version() if version is None else version
        return Snapshot(self.spark, version, self._record(version))

    def read(self, table: Table, part: str | None = None) -> DataFrame:
        return self.snapshot().read(table, part)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or roll them back if the block raises."""
        version = self._latest_version()
        if self._expected_version not in (None, version):
            raise ConcurrentUpdateError(
                f"{self.root} changed after version {self._expected_version}"
            )
        previous_record = self._record(version)
        record = deepcopy(previous_record)
        txn = Transaction(self, version + 1, record)
        try:
            yield txn
        except BaseException:
            txn.discard()
            raise
        if record == previous_record:
            return
        try:
            self._files.publish(
                self._commit_path(version + 1), json.dumps(record, indent=1).encode()
            )
        except FileExistsError as error:
            txn.discard()
            raise ConcurrentUpdateError(
                f"{self.root} changed after version {version}"
            ) from error
        if self._expected_version is not None:
            self._expected_version = version + 1

    @contextmanager
    def exclusive(self, version: int) -> Iterator[None]:
        """Fail the block's transactions if another writer has committed since ``version``."""
        self._expected_version = version
        try:
            yield
        finally:
            self._expected_version = None

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being consecutive."""
        version, step = self._version, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._version = version
        return version

    def _record(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "marks": {}}
        return json.loads(self._files.read_text(self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"
