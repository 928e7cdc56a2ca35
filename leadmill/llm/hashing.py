"""64-bit fingerprints of byte strings, words and shingles, and a hash table keyed by them.

Operators treat strings with the same fingerprint as equal. The collision probability for any two
distinct strings is about 2**-64. The hash is not designed to resist adversarial collisions.
"""

import string

import numpy as np

from leadmill.llm.arrays import RaggedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
SPACE = ord(" ")


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TABLE = make_translation_table(string.whitespace)
PUNCTUATION_TABLE = make_translation_table(string.whitespace + string.punctuation)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    keys = keys + GOLDEN_GAMMA
    keys ^= keys >> 30
    keys *= _MIX_MULTIPLIER_1
    keys ^= keys >> 27
    keys *= _MIX_MULTIPLIER_2
    keys ^= keys >> 31
    return keys


def sliding_uint64(data: np.ndarray, padding: int = 1) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``padding`` trailing zero bytes."""
    padded = np.concatenate([data, np.zeros(padding + 7, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the fingerprint of each byte span of ``data``."""
    blocks = sliding_uint64(data)
    head = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.astype(np.uint64) * _MIX_MULTIPLIER_1)
    long_spans = np.flatnonzero(lengths > 8)
    tail_indices = RaggedArray.ranges(1, (lengths[long_spans] - 1) >> 3)
    spans = np.repeat(long_spans, tail_indices.lengths)
    offsets = tail_indices.values << 3
    tail = (
        blocks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    hashes[long_spans] += tail_indices.holding(
        mix64(tail + offsets.astype(np.uint64) * _MIX_MULTIPLIER_2)
    ).sums()
    return hashes


def sliding_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the fingerprint of every ``width``-byte window, computed by repeatedly doubling the window."""
    current_width = min(width, 8)
    hashes = mix64(
        sliding_uint64(data)[: max(len(data) - current_width + 1, 0)]
        & _LOW_BYTE_MASKS[current_width]
    )
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * (GOLDEN_GAMMA + 8 * current_width) + hashes[step:]
        current_width = current_width + step
    return hashes


def find_word_spans(
    texts: RaggedArray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of True in ``word_mask``, splitting at text boundaries."""
    is_start = word_mask.copy()
    is_end = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    is_end[:-1] &= ~word_mask[1:]
    non_empty = texts.lengths > 0
    first_pos = texts.starts[non_empty]
    last_pos = texts.ends[non_empty] - 1
    is_start[first_pos], is_end[last_pos] = word_mask[first_pos], word_mask[last_pos]
    starts = np.flatnonzero(is_start)
    return starts, np.flatnonzero(is_end) + 1 - starts


def hash_words(texts: RaggedArray, table: bytes = WHITESPACE_TABLE) -> RaggedArray:
    """Return each text's word fingerprints, after normalizing with a ``make_translation_table`` table."""
    data = np.frombuffer(texts.values.tobytes().translate(table), np.uint8)
    starts, lengths = find_word_spans(texts, data != SPACE)
    return RaggedArray(
        hash_spans(data, starts, lengths), np.searchsorted(starts, texts.offsets)
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the fingerprint of every n-gram of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for offset in range(1, width):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + count]
    return mix64(combined)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Return each text's shingle hashes in order.

    A text with fewer than ``width`` words is padded to one shingle. A text with no words has none.
    """
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = RaggedArray.of(
        np.insert(words.values, np.repeat(words.ends, padding), 0),
        words.lengths + padding,
    )
    positions = RaggedArray.ranges(
        padded.starts, np.maximum(padded.lengths - width + 1, 0)
    )
    return positions.holding(hash_ngrams(padded.values, width)[positions.values])


class HashTable:
    """A linear-probing hash table that maps up to ``capacity`` fingerprints to numbers, in two flat arrays."""

    def __init__(self, capacity: int, dtype: type = np.int64) -> None:
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.uint64)
        self._values = np.zeros(2**self._bits, dtype)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        table = cls(len(keys), values.dtype)
        table.put(keys, values)
        return table

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value of each key (0 if missing) and a mask of the keys that were found."""
        slots = self._slots(keys)
        return self._values[slots], self._keys[slots] != 0

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        pending = np.flatnonzero(keys)
        while len(pending):
            slots = self._slots(keys[pending])
            self._keys[slots] = keys[pending]
            inserted = self._keys[slots] == keys[pending]
            self._values[slots[inserted]] = values[pending[inserted]]
            pending = pending[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the empty slot that ends its probe sequence if it is missing."""
        slots = (keys >> (64 - self._bits)).view(np.int64)
        stored_keys = self._keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) & (len(self._keys) - 1)
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys != 0)]
        return slots
