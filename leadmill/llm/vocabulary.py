"""Tokenizer loading, and pre-tokenization strategies that split text without changing its tokens."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadmill.llm.arrays import RaggedArray, gather_spans
from leadmill.llm.hashing import SPACE, find_word_spans

Spans = tuple[np.ndarray, np.ndarray]

_PUNCTUATION = '!"#$%&)*,.:;?@'
_IS_MARK, _IS_LETTER = (
    np.isin(range(256), list(chars.encode())) for chars in (_PUNCTUATION, ascii_letters)
)

# A pre-tokenizer is only used if it reproduces the library's tokens on these texts.
_PROBE_TEXTS = (
    "It's 12.5  o'clock,\nHE  said:\r\n\n\t\"naïve café\"   — 日本語 ́a ▁ b   c\x0b\x0cd. ",
    " one of the most",
    "".join(f"a{mark}com it{mark * 3} " for mark in _PUNCTUATION),
    "  ",
    "",
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file ``name`` in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A broadcastable wrapper for a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    Encodes without BOS/EOS tokens, truncation or padding. A *pre-token* is a span of text that
    the library encodes identically in isolation and in context.
    """

    def __init__(self, path: str) -> None:
        self._suffix = Path(path).suffix
        self._content = Path(path).read_bytes()
        if self._suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file.")
        self.pre_tokens: Callable[[RaggedArray], Spans] = next(
            filter(self._keeps_tokens, self._ways_to_cut())
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each UTF-8 text into token ids with the underlying library."""
        strings = (
            texts.to_binary().cast("string").to_numpy(zero_copy_only=False).tolist()
        )
        if self._suffix == ".model":
            ids = self._library.encode(strings, num_threads=1) if strings else []
        else:
            ids = [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        return RaggedArray.of(
            np.fromiter(chain.from_iterable(ids), "<u4"),
            np.fromiter(map(len, ids), np.int64),
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor | Tokenizer:
        if self._suffix == ".model":
            return SentencePieceProcessor(model_proto=self._content)
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ways_to_cut(self) -> list[Callable[[RaggedArray], Spans]]:
        """Return candidate pre-tokenizers, finest first. Text is not split if a token can span two words."""
        if self._suffix == ".model":
            pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
            spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
            spans_punct = True
        else:
            config = json.loads(self._content)
            added_chars = set(
                "".join(
                    token["content"] + " " * token["rstrip"]
                    for token in config["added_tokens"]
                )
            )
            spans_words = not config["pre_tokenizer"] or " " in added_chars
            spans_punct = bool(added_chars & set(_PUNCTUATION))
        if spans_words:
            return [_whole_text_spans]
        space_splitters = [
            _words,
            _split_without_leading_space,
            _split_with_leading_space,
            _whole_text_spans,
        ]
        return (
            space_splitters
            if spans_punct
            else [_split_words_and_punctuation, *space_splitters]
        )

    def _keeps_tokens(self, pre_tokenizer: Callable[[RaggedArray], Spans]) -> bool:
        encoded = [probe.encode() for probe in _PROBE_TEXTS]
        probes = RaggedArray.of(
            np.frombuffer(b"".join(encoded), np.uint8), np.array([*map(len, encoded)])
        )
        split_ids = self.encode(gather_spans(probes.values, *pre_tokenizer(probes)))
        return np.array_equal(split_ids.values, self.encode(probes).values)


def _words(texts: RaggedArray) -> Spans:
    """Split on whitespace, for tokenizers that discard it."""
    data = texts.values
    return find_word_spans(
        texts, (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    )


def _split_words_and_punctuation(texts: RaggedArray) -> Spans:
    """Split on whitespace and before punctuation that follows a letter, for tokenizers that do both.

    A word then maps to the same pre-token regardless of its trailing punctuation.
    """
    starts, lengths = _words(texts)
    data, ends = texts.values, starts + lengths
    punct_offsets = np.flatnonzero(_IS_MARK[data[1:]]) + 1
    punct_offsets = punct_offsets[_IS_LETTER[data[punct_offsets - 1]]]
    word_indices = np.searchsorted(starts, punct_offsets, side="right") - 1
    inside_word = starts[word_indices] < punct_offsets
    word_indices = word_indices[inside_word]
    punct_offsets = punct_offsets[inside_word]
    starts = np.insert(starts, word_indices + 1, punct_offsets)
    return starts, np.insert(ends, word_indices, punct_offsets) - starts


def _split_with_leading_space(texts: RaggedArray) -> Spans:
    """Split before spaces, for tokenizers that attach a space to the following word."""
    starts = np.flatnonzero(_cuts(texts))
    return starts, np.diff(starts, append=len(texts.values))


def _split_without_leading_space(texts: RaggedArray) -> Spans:
    """Split at spaces and drop the separator, for tokenizers that restore it by adding a prefix space."""
    starts, lengths = _split_with_leading_space(texts)
    skip_bytes = np.ones(len(starts), np.int64)
    skip_bytes[np.searchsorted(starts, texts.starts[texts.lengths > 0])] = 0
    return starts + skip_bytes, lengths - skip_bytes


def _whole_text_spans(texts: RaggedArray) -> Spans:
    non_empty = texts.lengths > 0
    return texts.starts[non_empty], texts.lengths[non_empty]


def _cuts(texts: RaggedArray) -> np.ndarray:
    """Return a mask of split points: the start of each text, and each non-final space that follows a word.

    A character with the lead byte C2, E1, E2 or E3 may be Unicode whitespace or the sentencepiece
    space marker, so text is never split after one.
    """
    data = texts.values
    is_boundary = data == SPACE
    is_boundary[1:] &= data[:-1] > SPACE
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    non_empty = texts.lengths > 0
    is_boundary[texts.ends[non_empty] - 1] = False
    is_boundary[texts.starts[non_empty]] = True
    return is_boundary
