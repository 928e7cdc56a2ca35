"""Readers for raw scraper search results in JSON Lines, CSV or Parquet.

The readers return the columns of ``POSTINGS`` plus ``problem``, ``raw_text`` and ``file``. Those
three are null for valid rows, so a single scan yields both valid and quarantined records.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.rows import pushdown_barrier
from leadmill.operators.postings import blank_to_null
from leadmill.operators.relational import union_all
from leadmill.schemas import POSTINGS, Table
from leadmill.sources.files import HadoopFileSystem

REJECTED_LINES = Table(
    "rejected_lines", {"problem": "string", "raw_text": "string", "file": "string"}
)

_RAW_POSTINGS = Table("landed", {**POSTINGS.types, **REJECTED_LINES.types})
_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unparsed"}
_ROW_JSON_EXPR = "to_json(struct(*))"
_FILE_PATH_EXPR = "_metadata.file_path AS path"


@dataclass(frozen=True)
class CsvSet:
    """A directory of UTF-8 CSV files whose headers all list the same posting ``columns``."""

    folder: str
    columns: Sequence[str] = tuple(POSTINGS.columns)
    line_separator: str = "\n"

    def __post_init__(self) -> None:
        unknown = [column for column in self.columns if column not in POSTINGS.types]
        missing = [column for column in POSTINGS.required if column not in self.columns]
        if unknown or missing:
            raise ValueError(
                f"{self.folder}: unknown columns {unknown}, missing columns {missing}"
            )


def read_search_partitions(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read ``folder/search_role=<role>/site=<site>/``, tagging rows with their search.

    A search that failed or found nothing has an empty folder or none, and simply adds no rows.
    """
    if not HadoopFileSystem(spark, path).exists(path):
        return _RAW_POSTINGS.empty(spark)
    if file_format == "json":
        return _validate_rows(_parse_json_lines(_read_lines(spark, path)))
    df = spark.read.load(path, file_format, POSTINGS.ddl)
    return _validate_rows(
        df.selectExpr(
            "*", "false AS malformed", f"{_ROW_JSON_EXPR} AS original", _FILE_PATH_EXPR
        )
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``value``, keeping partition columns as strings even if they look numeric."""
    lines_df = spark.read.text(path)
    if all(dtype == "string" for _, dtype in lines_df.dtypes):
        return lines_df
    return spark.read.schema(
        ", ".join(f"{column} string" for column in lines_df.columns)
    ).text(path)


def _parse_json_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line as JSON, wrapped in an outer object to detect trailing content.

    Spark's JSON source ignores anything after a line's first value, so it would silently drop the
    second of two postings with no line break between them.
    """
    json_fields = [
        column for column in POSTINGS.columns if column not in lines_df.columns
    ]
    posting_ddl = ", ".join(
        f"{column} {POSTINGS.types[column]}" for column in json_fields
    )
    parsed = F.from_json(
        F.concat(F.lit('{"posting":'), "value", F.lit(',"whole":true}')),
        f"posting struct<{posting_ddl}>, whole boolean, unparsed string",
        _PERMISSIVE_OPTIONS,
    )
    return (
        lines_df.filter("trim(value) <> ''")
        .select("*", F.expr(_FILE_PATH_EXPR), pushdown_barrier(parsed).alias("line"))
        .selectExpr(
            "* EXCEPT (value, line)",
            "line.posting.*",
            "line.whole IS NULL OR line.unparsed IS NOT NULL AS malformed",
            "value AS original",
        )
    )


def read_csv_sources(spark: SparkSession, sources: Sequence[CsvSet]) -> DataFrame:
    """Union CSV sources by column name. The read fails if a header differs from its source's columns.

    CSV cannot distinguish ``''`` from null, so both read as null. All other strings are unchanged.
    """
    dfs = [_RAW_POSTINGS.empty(spark)]
    for source in sources:
        if not HadoopFileSystem(spark, source.folder).exists(source.folder):
            continue
        source_ddl = ", ".join(
            f"{column} {POSTINGS.types[column]}" for column in source.columns
        )
        df = spark.read.options(**_PERMISSIVE_OPTIONS).csv(
            source.folder,
            schema=f"{source_ddl}, unparsed string",
            header=True,
            enforceSchema=False,
            multiLine=True,
            escape='"',
            lineSep=source.line_separator,
        )
        validation_exprs = (
            "unparsed IS NOT NULL AS malformed",
            f"coalesce(unparsed, {_ROW_JSON_EXPR}) AS original",
        )
        dfs.append(
            _validate_rows(df.selectExpr("*", *validation_exprs, _FILE_PATH_EXPR))
        )
    string_columns = [
        column for column, dtype in POSTINGS.types.items() if dtype == "string"
    ]
    return blank_to_null(union_all(dfs), string_columns)


def _validate_rows(df: DataFrame) -> DataFrame:
    """Flag malformed and incomplete rows. Requires ``malformed``, ``original`` and ``path`` columns."""
    is_incomplete = " OR ".join(f"{column} IS NULL" for column in POSTINGS.required)
    return _RAW_POSTINGS.conform(
        df.selectExpr(
            "*",
            f"CASE WHEN malformed THEN 'malformed' WHEN {is_incomplete} THEN 'incomplete' END"
            " AS problem",
            f"CASE WHEN malformed OR {is_incomplete} THEN original END AS raw_text",
            f"CASE WHEN malformed OR {is_incomplete} THEN path END AS file",
        )
    )
