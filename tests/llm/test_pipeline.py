"""Test the queries and the pipeline on a synthetic corpus with known data quality issues."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leadmill.llm import queries
from leadmill.llm.vocabulary import tokenizer_path
from leadmill.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.llm.test_toxicity import examples
from tests.support import checking_written_plans

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}

TEXT_GENERATOR = TextGenerator()
LABELLED_EXAMPLES = examples(300, TEXT_GENERATOR)
ITEM = TEXT_GENERATOR.text(30)
PASSAGE = TEXT_GENERATOR.text(60)
ORIGINAL = TEXT_GENERATOR.text(300)
PLANTED_DOCS = {
    "original": ORIGINAL,
    "copy": ORIGINAL,
    "near copy": TEXT_GENERATOR.edited(ORIGINAL, 2),
    "first with passage": f"{TEXT_GENERATOR.text(80)} {PASSAGE}",
    "second with passage": f"{PASSAGE}|own words",
    "leak": f"{TEXT_GENERATOR.text(50)} {ITEM} {TEXT_GENERATOR.text(50)}",
    "long": TEXT_GENERATOR.text(40_000),
}
TEXTS = [
    *(text for text, _ in LABELLED_EXAMPLES),
    *PLANTED_DOCS.values(),
    *EDGE_CASE_TEXTS,
]
PLANTED_DOC_IDS = {
    name: doc_id for doc_id, name in enumerate(PLANTED_DOCS, len(LABELLED_EXAMPLES))
}


def write_tables(output_dir, **rows_by_table):
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, "web", text and len(text) or 0)
            for doc_id, text in enumerate(TEXTS)
        ],
        labels=[
            *enumerate(label for _, label in LABELLED_EXAMPLES),
            (PLANTED_DOC_IDS["long"], None),
        ],
        benchmark=[(0, ITEM), (1, None)],
    )


def test_each_stage_removes_only_its_target_content(spark, folder):
    input_df = queries.read_table(spark, folder, "documents")
    null_id_df = input_df.filter(f"doc_id = {PLANTED_DOC_IDS['copy']}").selectExpr(
        "bigint(NULL)", "* EXCEPT (doc_id)"
    )
    docs = add_conflicting_columns(
        input_df.union(input_df.filter("doc_id = 1")).union(null_id_df),
        "toxicity",
        "removed",
        "rank",
    )
    input_dtypes, texts, dropped_ids = (
        docs.dtypes,
        dict(collect_sorted_tuples(docs, "doc_id", "text")),
        [],
    )
    with checking_written_plans():
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = materialize(stage(spark, docs, folder), name)
            previous_texts, texts = texts, dict(
                collect_sorted_tuples(docs, "doc_id", "text")
            )
            dropped_ids.append(previous_texts.keys() - texts.keys())
            assert docs.dtypes == input_dtypes
        pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)

    toxic_ids = {doc_id for doc_id, (_, label) in enumerate(LABELLED_EXAMPLES) if label}
    assert dropped_ids == [
        toxic_ids,
        {
            PLANTED_DOC_IDS["copy"],
            PLANTED_DOC_IDS["near copy"],
            TEXTS.index("ONE"),
            None,
        },
        set(),
        {PLANTED_DOC_IDS["leak"]},
    ]
    assert {
        doc_id: text for doc_id, text in texts.items() if text != TEXTS[doc_id]
    } == {PLANTED_DOC_IDS["second with passage"]: "|own words"}
    assert docs.filter("n_chars <> length(text)").isEmpty()
    assert [
        row[0] for row in collect_sorted_tuples(pieces_df.filter("piece = 0"), "doc_id")
    ] == sorted(texts)


def test_detects_contamination_after_substring_dedup_removes_part_of_item(
    spark, tmp_path
):
    generator = TextGenerator(3)
    items = [generator.text(60) for _ in range(3)]
    quotes = [
        " ".join(item.split()[start : start + 20])
        for item, start in zip(items, (0, 20, 40))
    ]
    texts = [
        f"{generator.text(30)} {part} {generator.text(30)}"
        for part in (*quotes, *items, "nothing")
    ]
    input_dir = write_tables(
        tmp_path, documents=enumerate(texts), benchmark=enumerate(items)
    )
    docs = corpus_pipeline.remove_repeated_passages(
        spark, queries.read_table(spark, input_dir, "documents"), input_dir
    )
    assert not any(
        item in text
        for item in items
        for (text,) in collect_sorted_tuples(docs, "text")
    )
    assert collect_sorted_tuples(
        corpus_pipeline.remove_contaminated(spark, docs, input_dir), "text"
    ) == [(texts[-1],)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []


def test_cli_writes_token_ids_even_for_invalid_utf8(spark, folder, tmp_path):
    # Synthetic text with deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 9000L AS doc_id, 'ka lo ' || string(x'ffc3') || ' mi' AS text"
    )
    for name in SCHEMAS:
        df = queries.read_table(spark, folder, name)
        if name == "documents":
            df = df.filter("doc_id < 100").unionByName(
                malformed_df, allowMissingColumns=True
            )
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    corpus_pipeline.main(["--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"])

    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    cleaned_df = queries.read_table(spark, f"{tmp_path}/out", "documents").selectExpr(
        "doc_id", "binary(text)"
    )
    texts = dict(collect_sorted_tuples(cleaned_df))
    token_ids_by_doc = {}
    for sequence in queries.read_table(spark, f"{tmp_path}/out", "sequences").collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        token_ids_by_doc.update(zip(sequence.doc_ids, map(list, pieces)))
    assert texts[9000] == b"ka lo \xff\xc3 mi"
    assert token_ids_by_doc == {
        doc_id: [
            *tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
            0,
        ]
        for doc_id, text in texts.items()
    }
    assert (
        queries.token_counts(spark, f"{tmp_path}/in")
        .filter("doc_id = 9000")
        .first()
        .n_tokens
        > 3
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.token_counts, "n_bytes bigint, n_tokens bigint, over_limit boolean"),
        (
            queries.jaccard_components,
            "n_shingles bigint, component_id bigint, n_links bigint",
        ),
        (
            queries.language_model_scores,
            "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
            " base_score double, score double",
        ),
        (
            queries.personal_data,
            "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
        ),
        (
            queries.packed_sequences,
            "piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_has_expected_schema_and_covers_all_documents(
    spark, folder, query, columns
):
    result_df = query(spark, folder)
    assert ", ".join(map(" ".join, result_df.dtypes)) == f"doc_id bigint, {columns}"
    rows = collect_sorted_tuples(result_df)
    assert {row[0] for row in rows} == set(range(len(TEXTS))) and not any(
        None in row for row in rows
    )


def test_benchmark_leaks_reports_item_id_and_position(spark, folder):
    leaks_df = queries.benchmark_leaks(spark, folder)
    assert leaks_df.columns == [
        "doc_id",
        "item_id",
        "first_word",
        "n_words",
        "similarity",
    ]
    assert collect_sorted_tuples(leaks_df) == [
        (PLANTED_DOC_IDS["leak"], 0, 50, 30, pytest.approx(1))
    ]


def test_personal_data_digest_covers_only_unambiguous_pii_types(spark, tmp_path):
    # The addresses and the account number are synthetic.
    texts = [None, "bo@10.0.0.1 IBAN NO9386011117947"]
    base_spans = "email:0:11,ip:3:11"
    assert collect_sorted_tuples(
        queries.personal_data(spark, write_tables(tmp_path, documents=enumerate(texts)))
    ) == [
        (0, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},iban:17:32",
        ),
    ]


def test_held_out_labels_are_excluded_from_training(spark, folder, tmp_path):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(len(TEXTS))
    ]
    flipped_labels = [
        (doc_id, label ^ held_out[doc_id])
        for doc_id, (_, label) in enumerate(LABELLED_EXAMPLES)
    ]
    flipped_dir = write_tables(
        tmp_path, documents=list(enumerate(TEXTS)), labels=flipped_labels
    )
    actual = collect_sorted_tuples(queries.toxicity_scores(spark, folder))
    assert actual == collect_sorted_tuples(queries.toxicity_scores(spark, flipped_dir))
    assert [row[1] for row in actual] == held_out


def test_repeated_substrings_digests_match_deduplicated_text(spark, folder):
    assert collect_sorted_tuples(queries.repeated_substrings(spark, folder)) == [
        (
            doc_id,
            size := len((text or "").encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for text, (doc_id, spans, retained_bytes) in zip(
            TEXTS, brute_force_substring_dedup(TEXTS, 100)
        )
    ]


def test_sharding_preserves_text_size_and_checksum(spark, folder):
    encoded = [(text or "").encode() for text in TEXTS]
    actual = collect_sorted_tuples(
        queries.shuffled_shards(spark, folder), "doc_id", "size", "text_crc32"
    )
    assert actual == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in enumerate(encoded)
    ]
