import random
from itertools import groupby
from math import ceil

import numpy as np
import pytest
from pyspark.errors import PySparkException

from leadmill.llm.packing import (
    pack_best_fit,
    pack_pieces,
    sequences,
    tokenize_into_pieces,
)
from leadmill.llm.tokens import broadcast_encoder
from leadmill.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
)
from tests.llm.test_tokens import library

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"
TOKENIZER_FILE = "word_bpe_49k.json"


def get_sequence_lengths(packed_df) -> list[int]:
    """Return the length of each sequence, asserting that its pieces have no gaps or overlaps."""
    sequence_lengths = []
    for _, pieces in groupby(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"),
        lambda piece: piece[0],
    ):
        end = 0
        for _, offset, length in pieces:
            assert offset == end
            end += length
        sequence_lengths.append(end)
    return sequence_lengths


def test_best_fit_assigns_item_to_fullest_bin_with_capacity():
    assert pack_best_fit([6, 7, 3, 4, 10, 1], 10) == (
        [0, 1, 1, 0, 2, 3],
        [0, 0, 7, 6, 0, 0],
        [10, 10, 10, 1],
    )


def test_packed_sequences_preserve_all_document_tokens(spark):
    generator = TextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generator.text(5000),
        *(generator.text(num_words) for num_words in range(40)),
    ]
    docs_df = add_conflicting_columns(documents(spark, texts), "ids", "piece")
    pieces_df = tokenize_into_pieces(
        docs_df,
        broadcast_encoder(docs_df, tokenizer_path(TOKENIZER_FILE)),
        64,
        end_id=0,
    )
    packed_df = pack_pieces(pieces_df, 64)
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in sequences(packed_df).collect()
    }
    restored_tokens = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_tuples(
        packed_df.drop("ids")
    ):
        assert start == 64 * piece == len(restored_tokens[doc_id])
        restored_tokens[doc_id] += tokens_by_sequence[sequence_id][
            offset : offset + length
        ]
    assert restored_tokens == [
        [*library(TOKENIZER_FILE)(text or ""), 0] for text in texts
    ]
    assert max(get_sequence_lengths(packed_df)) == 64


def test_underfilled_bins_are_merged_hierarchically_across_groups(spark):
    lengths = random.Random(0).choices(range(1, 40), k=1500)
    pieces_df = table(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECE_SCHEMA,
    )
    packed_df = pack_pieces(pieces_df, 100, items_per_group=25)
    sequence_lengths = get_sequence_lengths(packed_df)
    assert sum(sequence_lengths) == sum(lengths) and max(sequence_lengths) <= 100
    assert len(sequence_lengths) <= 1.05 * ceil(sum(lengths) / 100)
    assert len(sequence_lengths) < len(
        get_sequence_lengths(
            pack_pieces(pieces_df, 100, nearly_full=0, items_per_group=25)
        )
    )
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        pack_pieces(pieces_df.repartition(5), 100, items_per_group=25)
    )


def test_packing_terminates_when_no_bins_can_merge(spark):
    pieces_df = table(spark, [(doc_id, 0, 51) for doc_id in range(300)], PIECE_SCHEMA)
    assert (
        get_sequence_lengths(pack_pieces(pieces_df, 100, items_per_group=20))
        == [51] * 300
    )


def test_identical_rows_are_split_into_bounded_groups(spark):
    pieces_df = table(spark, [(None, 0, 1)] * 200, PIECE_SCHEMA)
    assert (
        get_sequence_lengths(
            pack_pieces(pieces_df, 100, nearly_full=0, items_per_group=20)
        )
        == [20] * 10
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces_df = add_conflicting_columns(
        table(spark, [(1, 0, 5), (1, 0, 5), (None, 0, 10)], PIECE_SCHEMA),
        "offset",
        "item",
        "bin",
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert (
        get_sequence_lengths(packed_df) == [10, 10]
        and collect_sorted_tuples(packed_df, "item") == [("mine",)] * 3
    )


def test_oversized_piece_raises(spark):
    with pytest.raises(PySparkException, match="does not fit"):
        pack_pieces(table(spark, [(1, 0, 11)], PIECE_SCHEMA), 10)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(table(spark, [], PIECE_SCHEMA), 10).collect() == []


def test_best_fit_matches_brute_force():
    lengths, bin_loads, bin_ids, offsets = (
        np.random.default_rng(0).integers(1, 65, 500).tolist(),
        [],
        [],
        [],
    )
    for length in lengths:
        candidate_bins = (
            bin_id for bin_id, load in enumerate(bin_loads) if load + length <= 64
        )
        bin_ids.append(
            max(candidate_bins, key=bin_loads.__getitem__, default=len(bin_loads))
        )
        bin_loads += [0] * (bin_ids[-1] == len(bin_loads))
        offsets.append(bin_loads[bin_ids[-1]])
        bin_loads[bin_ids[-1]] += length
    assert pack_best_fit(lengths, 64) == (bin_ids, offsets, bin_loads)
