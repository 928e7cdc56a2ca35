"""Map-side token counting and encoding with a two-tier lookup.

Texts are split into pre-tokens, most of which are repeats. The first tier is a broadcast hash table
of frequent pre-tokens. The second is a cache in each Python worker that persists across tasks. The
tokenizer library is called only for pre-tokens that miss both tiers, and pre-tokens are never shuffled.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray, gather_spans, iter_bounded_slices
from leadmill.llm.hashing import HashTable, hash_spans
from leadmill.llm.tasks import make_text_udf
from leadmill.llm.vocabulary import Vocabulary
from leadmill.parallel import repartition_if_small

_IDS_PER_ENTRY = 8
_SAMPLED_CHARACTERS = 4096


class TwoTierEncoder:
    """Encoder that looks up pre-tokens in a table of ``frequent`` ones, falling back to a cache.

    Entries in both tiers are packed integers: the low 32 bits hold the token count, and the high 32
    bits hold the offset of the token ids in a shared pool. The cache is reset when it is full.
    """

    def __init__(
        self, vocabulary: Vocabulary, frequent: pa.Array, cache_entries: int
    ) -> None:
        self._vocabulary = vocabulary
        self._cache_entries = cache_entries
        self._frequent = HashTable(len(frequent))
        self._frequent_ids = np.zeros(0, "<u4")
        for row_slice in iter_bounded_slices(frequent):
            pre_tokens = RaggedArray.from_binary(frequent[row_slice])
            ids = vocabulary.encode(pre_tokens)
            keys = hash_spans(pre_tokens.values, pre_tokens.starts, pre_tokens.lengths)
            self._frequent.put(keys, _entries(ids, len(self._frequent_ids)))
            self._frequent_ids = np.append(self._frequent_ids, ids.values)

    def counts(self, texts: RaggedArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        entries = self._look_up(texts)
        return entries.holding(entries.values & 0xFFFFFFFF).sums()

    def ids(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text."""
        entries = self._look_up(texts)
        ids = gather_spans(
            self._cache.pool, entries.values >> 32, entries.values & 0xFFFFFFFF
        )
        return RaggedArray(ids.values, ids.offsets[entries.offsets])

    @cached_property
    def _cache(self) -> "_Cache":
        return _Cache(self._frequent_ids, self._cache_entries)

    def _look_up(self, texts: RaggedArray) -> RaggedArray:
        starts, lengths = self._vocabulary.pre_tokens(texts)
        keys = hash_spans(texts.values, starts, lengths)
        entries, found = self._frequent.get(keys)
        table_misses = np.flatnonzero(~found)
        if not self._cache.has_room(len(table_misses)):
            self._cache = _Cache(
                self._frequent_ids, max(self._cache_entries, len(table_misses))
            )
        entries[table_misses], is_cached = self._cache.table.get(keys[table_misses])
        misses = table_misses[~is_cached]
        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        ids = self._vocabulary.encode(
            gather_spans(
                texts.values, starts[misses[first_idx]], lengths[misses[first_idx]]
            )
        )
        entries[misses] = self._cache.add(new_keys, ids)[inverse]
        return RaggedArray(entries, np.searchsorted(starts, texts.offsets))


class _Cache:
    def __init__(self, frequent_ids: np.ndarray, capacity: int) -> None:
        self.table = HashTable(capacity)
        self._free_entries = capacity
        self._used = len(frequent_ids)
        self._most = len(frequent_ids) + _IDS_PER_ENTRY * capacity
        self.pool = np.zeros(self._most, "<u4")
        self.pool[: self._used] = frequent_ids

    def has_room(self, num_entries: int) -> bool:
        return num_entries <= self._free_entries and self._used < self._most

    def add(self, keys: np.ndarray, ids: RaggedArray) -> np.ndarray:
        entries = _entries(ids, self._used)
        end = self._used + len(ids.values)
        if end > len(self.pool):
            self.pool = np.resize(self.pool, end)
        self.pool[self._used : end] = ids.values
        self.table.put(keys, entries)
        self._used, self._free_entries = end, self._free_entries - len(keys)
        return entries


def _entries(ids: RaggedArray, pool_offset: int) -> np.ndarray:
    return (ids.starts + pool_offset) << 32 | ids.lengths


def broadcast_encoder(
    docs: DataFrame,
    tokenizer_file: str,
    table_entries: int = 2**17,
    cache_entries: int = 2**21,
    sample_rows: int = 4096,
) -> Broadcast[TwoTierEncoder]:
    """Broadcast an encoder whose first-tier table is built from a sample of ``docs``.

    The table holds at most ``table_entries`` pre-tokens: the most frequent of those that occur more
    than once in the prefixes of up to ``sample_rows`` texts. These two limits and ``cache_entries``
    affect only speed and memory use, never results.
    """
    vocabulary = Vocabulary(tokenizer_file)
    prefixes = docs.select(
        F.substring(F.make_valid_utf8("text"), 1, _SAMPLED_CHARACTERS).alias("text")
    )
    sample_df = prefixes.sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    ).limit(sample_rows)
    sample_texts = RaggedArray.from_binary(sample_df.toArrow()["text"].combine_chunks())
    starts, lengths = vocabulary.pre_tokens(sample_texts)
    keys = hash_spans(sample_texts.values, starts, lengths)
    _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
    top_idx = np.argsort(-counts, kind="stable")[
        : min(table_entries, np.count_nonzero(counts > 1))
    ]
    frequent = gather_spans(
        sample_texts.values, starts[first_idx[top_idx]], lengths[first_idx[top_idx]]
    ).to_binary()
    return docs.sparkSession.sparkContext.broadcast(
        TwoTierEncoder(vocabulary, frequent, cache_entries)
    )


def count_tokens(
    docs: DataFrame, encoder: Broadcast[TwoTierEncoder], output_col: str = "n_tokens"
) -> DataFrame:
    """Add ``output_col`` with the number of tokens in ``text``.

    All rows are kept, including duplicates, and an existing ``output_col`` is replaced. A null or
    empty text has zero tokens. Special tokens in a text follow the tokenizer library's default
    handling. An empty input returns no rows. Invalid UTF-8 bytes are read as U+FFFD. Long texts are
    not truncated and need tens of times their size in memory.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.counts(RaggedArray.from_binary(texts)))

    count_udf = make_text_udf(docs.sparkSession, count_batch, "bigint")
    return repartition_if_small(docs).withColumn(
        output_col, count_udf(F.make_valid_utf8("text"))
    )
