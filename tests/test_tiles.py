"""Tests for tiled similarity joins, which shuffle whole keys instead of key segments. All names are synthetic."""

from dataclasses import replace
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from leadmill.operators import similarity_join as joins
from leadmill.operators import tiles
from leadmill.operators.blocking import BlockingConfig, sign_keys
from leadmill.reports.tuning import match_threshold_sweep
from leadmill.scratch import materialize
from tests import brute_force
from tests.support import columns, shuffling_at_most, collect_tuples
from tests.test_similarity_join import agencies, families, scores

TILED_BLOCKING = BlockingConfig(broadcast_bytes=0, shuffle_bytes=0, crowded_bucket=2)


@pytest.fixture
def no_shuffled_pieces(monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("the keys' pieces were joined as rows")

    monkeypatch.setattr(joins, "_scored", fail_if_called)


def generate_long_names(count):
    """Generate mutually dissimilar names long enough that each would probe thousands of segments."""
    rng = Random(count)
    return ["".join(rng.choices(ascii_lowercase, k=100)) for _ in range(count)]


@pytest.mark.parametrize(
    "threshold, tile_keys", [(90, 1000), (85, 3), (70, 1000), (30, 1000), (100, 1000)]
)
def test_tiled_self_join_matches_brute_force(
    spark, no_shuffled_pieces, threshold, tile_keys
):
    keys_df = columns(spark, key=[*families(), None])
    config = replace(TILED_BLOCKING, tile_keys=tile_keys)
    result_df = joins.similar_pairs(keys_df, threshold, config)
    assert scores(result_df) == brute_force.find_matching_pairs(families(), threshold)


def test_tiled_two_sided_join_matches_brute_force(spark, no_shuffled_pieces):
    keys = families() + agencies()
    left_df = columns(spark, key=keys[::2])
    right_df = columns(spark, key=keys[::3])
    expected_pairs = [
        (a, b)
        for a in keys[::2]
        for b in keys[::3]
        if a != b and brute_force.matches(a, b, 85)
    ]
    result_df = joins.similarity_join(left_df, right_df, 85, TILED_BLOCKING)
    assert scores(result_df) == {
        pair: brute_force.score(*pair) for pair in expected_pairs
    }
    assert joins.similarity_join(
        left_df, right_df.limit(0), 85, TILED_BLOCKING
    ).isEmpty()


@pytest.mark.parametrize(
    "alphabet, length, stems",
    [
        ("a\0 1é𠮷", 12, 40),
        (ascii_lowercase, 14, 40),
        ("".join(map(chr, range(0x4E00, 0x5200))), 260, 2),
    ],
    ids=["few letters", "latin", "long and many letters"],
)
def test_repeated_splitting_preserves_all_matches(alphabet, length, stems):
    rng = Random(length)

    def insert_random_chars(text, count):
        chars = list(text)
        for _ in range(count):
            chars.insert(rng.randint(0, len(chars)), rng.choice(alphabet))
        return "".join(chars)

    base_names = [
        "".join(rng.choices(alphabet, k=length)) + " labs" for _ in range(stems)
    ]
    for left_inserts, right_inserts in [(3, 3), (0, 5), (4, 1)]:
        left, right = (
            [insert_random_chars(text, n) for text in base_names * 2]
            for n in (left_inserts, right_inserts)
        )
        keys = pa.array(left + right).cast(pa.binary())
        tile = pa.table(
            {"key": keys, "is_left": [True] * len(left) + [False] * len(right)}
        )
        batches = tiles._tile_matches(
            [len(left[0]), 0, len(right[0]), 0], tile, 85, 1, one_way=False
        )
        actual = {row for batch in batches for row in zip(*batch.to_pydict().values())}
        expected_pairs = [
            (a, b) for a in left for b in right if brute_force.matches(a, b, 85)
        ]
        assert expected_pairs
        assert actual == {
            (a.encode(), b.encode(), brute_force.common_length(a, b))
            for a, b in expected_pairs
        }


def test_tiled_join_handles_oversized_keys_and_invalid_utf8(spark, no_shuffled_pieces):
    text = "".join(Random(1).choices(ascii_lowercase, k=3000))
    near_duplicate = f"0{text[1:1500]}1{text[1501:-1]}2"
    # These synthetic bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT string(X'61FF62636465666768') UNION ALL SELECT 'zzzzzzzzz'"
    )
    keys_df = columns(spark, key=[text, near_duplicate, text[::-1], text * 10]).union(
        malformed_df
    )
    assert scores(joins.similar_pairs(keys_df, blocking=TILED_BLOCKING)) == {
        (near_duplicate, text): 200 * 2997 / 6000
    }


def test_threshold_sweep_avoids_segment_shuffle_for_long_keys(
    spark, no_shuffled_pieces
):
    names = generate_long_names(600)
    posting_names = names + [name[:88] + "0" * 12 for name in names[:50]]
    postings_df = columns(spark, seq=range(len(posting_names)), company=posting_names)
    companies_df = columns(
        spark, id=range(20), normalized_key=["1" * 8 + name[8:] for name in names[-20:]]
    )
    sweep_df = match_threshold_sweep(postings_df, companies_df, (85, 95))
    actual = collect_tuples(
        sweep_df, "threshold", "pairs", "survivors", "known_survivors"
    )
    assert actual == [(85, 50, 600, 20), (95, 0, 650, 0)]


def test_large_join_with_precomputed_signatures_avoids_segment_shuffle(
    spark, no_shuffled_pieces
):
    names = generate_long_names(1200)
    signatures_df = materialize(
        sign_keys(columns(spark, key=[*names, names[0], "a" * 200, None]), 90), "signed"
    )
    expected = {(name[:90] + "0" * 10, name): 90 for name in names[:100]} | {
        ("a" * 175, "a" * 200): 280 / 3
    }
    assert (
        scores(
            joins.join_signed(
                columns(spark, key=[key for key, _ in expected]), signatures_df
            )
        )
        == expected
    )


def test_tiled_join_shuffles_fewer_bytes_than_raw_keys(spark, no_shuffled_pieces):
    rng = Random(3)
    names = ["".join(rng.choices(ascii_lowercase, k=20)) for _ in range(20_000)]
    expected = {(name[:-1] + "0", name): 95 for name in names[::400]}
    left_df = columns(spark, key=[key for key, _ in expected])
    right_df = columns(spark, key=names)
    with shuffling_at_most(spark, sum(map(len, names))):
        result_df = joins.similarity_join(
            left_df, right_df, 90, BlockingConfig(broadcast_bytes=0, shuffle_bytes=0)
        )
    assert scores(result_df) == expected


def test_packing_into_small_blocks_preserves_keys_and_partitions(monkeypatch):
    monkeypatch.setattr(tiles, "_SORTED_BYTES", 500)
    monkeypatch.setattr(tiles, "_BLOCK_KEYS", 7)
    keys = [b"\0\xff%d" % i for i in range(200)]
    table = pa.table(
        {
            "own": list(map(len, keys)),
            "share": [key[-1] % 3 for key in keys],
            "key": keys,
        }
    )
    actual = [
        (block["own"][0].as_py(), block["share"][0].as_py(), key)
        for block in tiles._pack_key_blocks(iter(table.to_batches(11)))
        for key in tiles._unpack_key_blocks(
            pa.table({"block": block["block"], "is_left": [True]})
        )["key"].to_pylist()
    ]
    assert sorted(actual) == sorted(zip(*table.to_pydict().values()))
