"""Queries that run the corpus operators with production settings, given a session and a table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.decontamination import find_leaks
from leadmill.llm.jaccard_join import find_near_duplicate_groups
from leadmill.llm.neighbours import build_index, find_nearest_neighbours
from leadmill.llm.packing import pack_pieces, tokenize_into_pieces
from leadmill.llm.pii import HIGH_PRECISION_RECOGNIZERS, find_pii
from leadmill.llm.sharding import shuffle_into_shards
from leadmill.llm.substring_dedup import mark_repeated_spans
from leadmill.llm.suffix_tree import score_texts, train_suffix_tree
from leadmill.llm.tokens import broadcast_encoder, count_tokens
from leadmill.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from leadmill.llm.vocabulary import tokenizer_path

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 8


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the classifier on ``labels.toxic``, holding out a third of the ids for testing."""
    is_train = ~_in_fold(1, 3)
    train_labels = labels.filter(is_train).select(
        "doc_id", F.col("toxic").alias("label")
    )
    return train_toxicity(
        docs.filter(is_train).select("doc_id", "text").join(train_labels, "doc_id")
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize each document, append the end token and split it into pieces that fit a training sequence."""
    encoder = broadcast_encoder(docs, tokenizer_path("word_bpe_49k.json"))
    return tokenize_into_pieces(docs, encoder, SEQUENCE_TOKENS, end_id=0)


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = (
        build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")), "score"
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(1, 3).alias("held_out"), "score", predicted)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    docs_with_counts = count_tokens(
        docs, broadcast_encoder(docs, tokenizer_path("piece_bpe_32k.model"))
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return docs_with_counts.select(
        "doc_id", _text_bytes().alias("n_bytes"), "n_tokens", over_limit
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards balanced by row count and return each one's position."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        F.expr("crc32(binary(coalesce(text, ''))) AS text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained with a seventh of the ids held out."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, 7)
    tree = train_suffix_tree(docs.filter(~is_held_out))
    train_tokens = F.lit(tree.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 85% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=4, min_similarity=0.85).drop(
        "text_hash"
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier 100-byte substrings, and a hash of the remainder."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_repeated_spans(docs, length=100).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        F.expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.expr("bigint(size(removed)) AS n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_packed_pieces(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each benchmark item found in a document, with its position and similarity."""
    return find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the high-precision kinds."""
    high_precision_kinds = [
        recognizer.kind for recognizer in HIGH_PRECISION_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return find_pii(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_precision_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_precision_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii")).alias("spans"),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC32 of ``doc_id``. Null ids are in no fold."""
    return F.expr(f"crc32(binary(string(doc_id))) % {num_folds} <=> {fold}")


def _text_bytes() -> Column:
    return F.expr("bigint(coalesce(octet_length(text), 0))")
