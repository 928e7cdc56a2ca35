"""Detect periodic runs of words (tandem repeats), as found in spam and looping generated text.

A *run* is a maximal span of words with smallest period q and a length of at least
max(min_length, 2q). Shifted by q, it overlaps itself in at least q words, and in at least half of
``min_length``. Some k-gram in that guaranteed overlap therefore occurs twice, q words apart.

The search uses seed-and-extend. Such a pair of occurrences in one text is a seed on the diagonal of
lag q. Each seed is extended in both directions, and the furthest position reached per lag is
tracked to skip later seeds in the same span. Longer lags guarantee more overlap, so k doubles from
one band of lags to the next. In addition, a self-overlapping k-gram is paired only where its
repetition begins. Together these keep the number of seeds per band linear in the text length, even
if the text is a single repeated word. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray, run_start_mask
from leadmill.llm.hashing import (
    GOLDEN_GAMMA,
    SPACE,
    hash_spans,
    mix64,
    hash_ngrams,
    find_word_spans,
)
from leadmill.llm.tasks import make_text_udf
from leadmill.parallel import repartition_if_small

MIN_LENGTH = 12

_REPETITION_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def find_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, name: str = "repetition"
) -> DataFrame:
    """Add a struct column ``name`` with the ``runs`` found in ``text`` and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared bytewise and indexed from 0. Each run has a
    ``start``, ``length`` and ``period`` in words, and runs are sorted by start, then period. The
    collapsed text omits every word that falls after the first period of any run, along with the
    whitespace before that word.

    A null or empty text has no runs and is returned unchanged. Invalid UTF-8 passes through. All rows
    are preserved, including duplicates, and an existing ``name`` column is overwritten. Empty input
    returns no rows. Each text is searched in full, using about 200 bytes of memory per word.
    """
    if min_length < 2:
        raise ValueError("A run has at least two words.")
    runs_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _compute_repetition(texts, min_length),
        _REPETITION_SCHEMA,
    )
    return repartition_if_small(docs).withColumn(name, runs_udf(F.col("text")))


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Replace ``text`` with its collapsed form from ``find_runs``, leaving other columns unchanged."""
    return find_runs(docs, min_length, name="text").withColumn(
        "text", F.col("text.collapsed")
    )


def _compute_repetition(texts: pa.Array, min_length: int) -> pa.Array:
    text_bytes = RaggedArray.from_binary(texts)
    data = text_bytes.values
    word_starts, word_lengths = find_word_spans(
        text_bytes, (data != SPACE) & ((data < 0x09) | (data > 0x0D))
    )
    words = RaggedArray(
        hash_spans(data, word_starts, word_lengths),
        np.searchsorted(word_starts, text_bytes.offsets),
    )
    run_starts, run_lengths, periods = _detect_runs(words, min_length).T

    word_ends = word_starts + word_lengths
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, word_ends[run_starts + periods - 1], 1)
    np.add.at(coverage_deltas, word_ends[run_starts + run_lengths - 1], -1)
    keep_mask = text_bytes.holding(np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0)
    collapsed = (
        RaggedArray.of(data[keep_mask.values], keep_mask.sums())
        .to_binary()
        .view(pa.string())
    )

    relative_starts = run_starts - words.starts[words.owner_of(run_starts)]
    runs = pa.StructArray.from_arrays(
        [relative_starts, run_lengths, periods], ["start", "length", "period"]
    )
    runs_by_text = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(run_starts, words.offsets), pa.int32()), runs
    )
    return pa.StructArray.from_arrays(
        [runs_by_text, pc.if_else(texts.is_valid(), collapsed, None)],
        ["runs", "collapsed"],
    )


def _detect_runs(words: RaggedArray, min_length: int) -> np.ndarray:
    """Return one (start, length, period) row per run, where start indexes the flattened ``words``."""
    size, min_lag = (min_length + 1) // 2, 1
    # Salt each word hash with its text's index, so k-grams never match across texts or text boundaries.
    grams = hash_ngrams(
        mix64(words.values + words.owners().astype(np.uint64) * GOLDEN_GAMMA), size
    )
    positions, periods = np.arange(len(grams)), {}
    while len(positions := _index_repeated_kgrams(grams, positions)):
        for start, end, lag in _diagonals(
            grams, size, *_find_seed_pairs(grams, positions, size, min_lag)
        ):
            if end - start >= max(min_length, 2 * lag):
                # Multiples of a period match the same span, so keep the smallest lag.
                periods[start, end] = min(lag, periods.get((start, end), lag))
        positions = positions[positions + size < len(grams)]
        grams[positions] = mix64(
            grams[positions] * GOLDEN_GAMMA + grams[positions + size]
        )
        grams, size, min_lag = grams[:-size], 2 * size, 2 * size
    runs = sorted(
        (start, period, end - start) for (start, end), period in periods.items()
    )
    return np.array(runs, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _index_repeated_kgrams(grams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the ``positions`` whose k-gram occurs more than once, grouped by k-gram."""
    positions = positions[np.argsort(grams[positions], kind="stable")]
    is_group_start = run_start_mask(grams[positions])
    return positions[~(is_group_start & np.roll(is_group_start, -1))]


def _find_seed_pairs(
    grams: np.ndarray, positions: np.ndarray, size: int, min_lag: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first position and lag of pairs of equal k-grams with ``min_lag <= lag < 2 * size``.

    An occurrence within ``size / 2`` of the previous one is paired only with that one. This misses
    no runs: if it applied to every k-gram in a period, the run would have a smaller period.
    """
    search_keys = (
        np.cumsum(run_start_mask(grams[positions])) * (len(grams) + 2 * size)
        + positions
    )
    gaps = np.diff(search_keys, prepend=0)
    lower_bounds = np.searchsorted(
        search_keys, search_keys - np.where(2 * gaps > size, 2 * size - 1, gaps)
    )
    upper_bounds = np.searchsorted(search_keys, search_keys - min_lag, side="right")
    matches = RaggedArray.ranges(
        lower_bounds, np.maximum(upper_bounds - lower_bounds, 0)
    )
    firsts = positions[matches.values]
    order = np.argsort(firsts)
    return firsts[order], (positions[matches.owners()] - firsts)[order]


def _diagonals(
    grams: np.ndarray, size: int, firsts: np.ndarray, lags: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, lag) for each maximal span that contains a seed and repeats at its lag."""
    grams_view = memoryview(grams)
    furthest_by_lag = {}
    for first, lag in zip(firsts.tolist(), lags.tolist()):
        if first > furthest_by_lag.get(lag, -1):
            furthest_by_lag[lag] = _extend(grams_view, first, lag, size)
            yield _extend(grams_view, first, lag, -size), furthest_by_lag[
                lag
            ] + size + lag, lag


def _extend(grams: memoryview, place: int, lag: int, step: int) -> int:
    """Extend a match along its diagonal one full k-gram at a time, halving the step on each mismatch."""
    while step:
        next_position = place + step
        if (
            0 <= next_position < len(grams) - lag
            and grams[next_position] == grams[next_position + lag]
        ):
            place = next_position
        else:
            step = int(step / 2)
    return place
