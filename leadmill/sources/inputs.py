"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

import re
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill import schemas
from leadmill.config import JOB_BOARD_DOMAINS
from leadmill.operators.domains import Blocklist
from leadmill.schemas import Table
from leadmill.sources.files import HadoopFileSystem

# Tables written by external services. Each exists only after its service's first response.
_RESPONSE_TABLES = (
    schemas.ENRICHMENT_RESPONSES,
    schemas.FINDER_RESPONSES,
    schemas.VERIFICATIONS,
    schemas.EXPORT_ACKS,
    schemas.KNOWN_EMAILS,
    schemas.NAME_REVIEWS,
)

# By default Spark skips files a week older than the newest, which can drop moved or restored files.
_MAX_FILE_AGE = "100000d"


class Inputs:
    """Reads the tables in ``folder``, always with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark, str(folder))
        self._folder = self._files.absolute(str(folder))
        self._given: dict[Table, DataFrame] = {}

    def replacing(self, table: Table, df: DataFrame) -> "Inputs":
        """Return a copy of these inputs in which ``df`` overrides batch reads of ``table``."""
        new_inputs = copy(self)
        new_inputs._given = {**self._given, table: table.conform(df)}
        return new_inputs

    def path(self, table: Table) -> str:
        return f"{self._folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return self._files.exists(self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Batch-read the table. A missing response table reads as empty; any other missing table raises."""
        if table in self._given:
            return self._given[table]
        if table in _RESPONSE_TABLES and not self.has(table):
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a directory, whereas a glob can also match a single file.
        return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", self.path(table)))

    @cached_property
    def blocklist(self) -> Blocklist:
        """The blocked domains from the input directory, defaulting to the well-known job boards."""
        if self.has(schemas.BLOCKED_DOMAINS):
            return Blocklist(self.read(schemas.BLOCKED_DOMAINS))
        job_board_domains = F.explode(F.lit(list(JOB_BOARD_DOMAINS))).alias("domain")
        return Blocklist(self.spark.range(1).select(job_board_domains))
