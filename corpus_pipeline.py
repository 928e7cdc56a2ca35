"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the auxiliary
tables ``labels`` and ``benchmark``. All stages except the last preserve their input columns.
Null or empty text passes through deduplication and decontamination, and is packed as a single EOS
token. Empty input produces empty output. Invalid UTF-8 bytes are preserved in the text, and are scored
and packed as U+FFFD. Every stage loads each text in full, even a very long one, and may need up to about
100 times its size in memory. See the operator docstrings for other edge cases.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.decontamination import EXCERPT_WORDS, drop_contaminated
from leadmill.llm.jaccard_join import drop_near_duplicates
from leadmill.llm.packing import pack_pieces, sequences
from leadmill.llm.queries import (
    SEQUENCE_TOKENS,
    build_packed_pieces,
    read_table,
    fit_toxicity_model,
    build_training_pieces,
)
from leadmill.llm.substring_dedup import remove_repeated_spans
from leadmill.llm.tasks import materialize_result
from leadmill.llm.toxicity import drop_toxic
from leadmill.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring 0.7 or higher."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of 100+ bytes, drop documents this empties, and recompute ``n_chars``."""
    deduplicated = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, or an excerpt of one left by substring deduplication."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), excerpt_words=EXCERPT_WORDS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence."""
    return build_packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the cleaned documents and the packed training sequences with their token ids."""
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "--input", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for documents and sequences"
    )
    args = parser.parse_args(argv)
    cleaned = _run_stages(STAGES[:-1], get_session(), args.input)
    cleaned.write.parquet(f"{args.output}/documents.parquet")
    packed = pack_pieces(build_training_pieces(cleaned), SEQUENCE_TOKENS)
    sequences(packed).write.parquet(f"{args.output}/sequences.parquet")


if __name__ == "__main__":
    main()
