from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadmill.llm.arrays import RaggedArray
from leadmill.llm.tokens import TwoTierEncoder, broadcast_encoder, count_tokens
from leadmill.llm.vocabulary import Vocabulary, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aB1.'\n\r\t\x0b\x1c\x00é́\u0085  　▁Σİ日🙂",
    *[" ", " ", " ", "  ", "the", "'s", "<s>", "<0x41>", "<|endoftext|>"],
]


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def tiny_encoder(name: str) -> TwoTierEncoder:
    return TwoTierEncoder(
        Vocabulary(tokenizer_path(name)),
        pa.array(["the", " the", "a"]),
        cache_entries=16,
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=400)
def test_two_tier_encoder_matches_reference_tokenizer(name, texts):
    text_bytes = RaggedArray.from_binary(pa.array(texts, pa.string()))
    expected = [*map(library(name), texts)]
    assert tiny_encoder(name).ids(text_bytes).to_lists().to_pylist() == expected
    assert tiny_encoder(name).counts(text_bytes).tolist() == [*map(len, expected)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_tokenizer_only_encodes_uncached_rare_pre_tokens(name, monkeypatch):
    vocabulary = Vocabulary(tokenizer_path(name))
    batch_sizes = []
    encoder = TwoTierEncoder(vocabulary, pa.array(["the", " the"]), cache_entries=64)
    original_encode = vocabulary.encode
    monkeypatch.setattr(
        vocabulary,
        "encode",
        lambda texts: batch_sizes.append(len(texts)) or original_encode(texts),
    )
    for _ in range(2):
        encoder.counts(RaggedArray.from_binary(pa.array(["the cat the dog the cat"])))
    assert batch_sizes == [2, 0]


def test_counts_tokens_without_truncation_or_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        TextGenerator().text(100_000),
        "x" * 20_000,
        "again",
        "again",
    ]
    docs = add_conflicting_columns(documents(spark, texts), "n_tokens")
    counts_df = count_tokens(
        docs,
        broadcast_encoder(docs, tokenizer_path(TOKENIZER_FILES[0]), table_entries=50),
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == [
        *enumerate(len(library(TOKENIZER_FILES[0])(text or "")) for text in texts)
    ]
    assert counts_df.columns == docs.columns
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_counts_tokens_for_duplicate_rows_and_null_ids(spark):
    rows = [(1, "said twice"), (1, "said twice"), (None, "nameless"), (None, None)]
    docs = table(spark, rows)
    counts_df = count_tokens(
        docs, broadcast_encoder(docs, tokenizer_path(TOKENIZER_FILES[0]))
    )
    assert collect_sorted_tuples(counts_df) == [
        (doc_id, text, len(library(TOKENIZER_FILES[0])(text or "")))
        for doc_id, text in rows
    ]


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [])
    assert (
        count_tokens(
            docs, broadcast_encoder(docs, tokenizer_path(TOKENIZER_FILES[0]))
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        Vocabulary(tokenizer_path("byte_bpe_50k.tiktoken"))
