"""Tokenise text with a ``tokenizers`` file, caching token ids per word to avoid re-encoding repeated words.

A *word* here is a span of text that a word-based tokenizer encodes identically in any context. A word starts at the
beginning of a whitespace run, or where common punctuation follows an ASCII letter. Splitting preserves every byte.
"""

import os
import re
import string
import struct
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from racelake.llm.tasks import (
    WorkerSingleton,
    to_binary_array,
    get_binary_buffers,
    to_bytes_list,
)

SLICE_BYTES = 8 << 20
REMEMBERED_WORDS = 2_000_000

_WHITESPACE_BYTES = list(b" \t\n\v\f\r")
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# Word boundary lookup table, indexed by two adjacent bytes. At a boundary, the second byte is always below 64.
_IS_BOUNDARY = np.zeros((256, 64), bool)
_IS_BOUNDARY[np.ix_(np.setdiff1d(range(256), _WHITESPACE_BYTES), _WHITESPACE_BYTES)] = (
    True
)
_IS_BOUNDARY[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?#$%&*"))] = True

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

_PROBE_TEXT = "It's  a Test,\tok.\n\n Café!? 12.5   x&y "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, returning a flat dictionary-encoded array and the offsets of each text."""
    data, text_offsets = get_binary_buffers(texts)
    is_word_start = _word_start_mask(data)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return to_binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, text_offsets
    )


def assemble_token_ids(
    word_token_ids: pa.Array,
    word_indices: np.ndarray,
    text_offsets: np.ndarray,
    id_type: np.dtype,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a flat token id array and the offsets of each text from the token ids of the distinct words."""
    data, offsets = get_binary_buffers(word_token_ids.take(word_indices))
    return (
        data.view(id_type),
        offsets[text_offsets].astype(np.int64) // id_type.itemsize,
    )


class WordEncoder:
    """A tokenizer wrapper that encodes individual words without truncation, padding or added special tokens."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._words = self._ids = pa.array([], pa.binary())
        self._spelling = {
            ord(char): "".join(self._pieces(char)) for char in " " + _LATIN_LETTERS
        }
        alphabet = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
        self._spells_plainly = self._pieces(alphabet) == [
            alphabet.translate(self._spelling)
        ]

    def encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each word as the bytes of an ``id_type`` array.

        Normalisation and pre-tokenisation dominate the runtime. If they leave a run of Latin letters unsplit and map
        each character independently, such words take a fast path that calls the BPE model directly.
        """
        tokenize = self.tokenizer.model.tokenize
        is_latin_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
        encoded = []
        for word in words:
            text = word.decode(errors="replace")
            if self._spells_plainly and is_latin_word(text):
                ids = [token.id for token in tokenize(text.translate(self._spelling))]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            encoded.append(struct.pack(f"<{len(ids)}{self.id_type.char}", *ids))
        return encoded

    def encode_texts(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat token id array, with ``end_id`` appended to each text, and the offsets of each text."""
        words, text_offsets = split_words(texts)
        ids, offsets = assemble_token_ids(
            self._recall(words.dictionary), words.indices, text_offsets, self.id_type
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenise a text, returning the inputs to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in this worker's cache, encoding only the cache misses."""
        if len(self._words) > REMEMBERED_WORDS:
            self._words = self._ids = pa.array([], pa.binary())
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(self.encode_words(to_bytes_list(misses)), pa.binary())]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)


def load_encoder(spark: SparkSession, path: str) -> tuple[WordEncoder, WorkerSingleton]:
    """Load a tokenizer file as a driver-side encoder and a per-worker singleton. Only the driver reads the file.

    Raises ``ValueError`` if a probe text shows that tokens cross word boundaries, which would produce incorrect ids.
    """
    factory = partial(WordEncoder, Path(path).read_text(encoding="utf-8"))
    encoder = factory()
    added_tokens = [
        token.content for token in encoder.tokenizer.get_added_tokens_decoder().values()
    ]
    probe = _PROBE_TEXT.join(["", *added_tokens, ""])
    probe_ids, _ = encoder.encode_texts(pa.array([probe]), end_id=0)
    if (
        probe_ids[:-1].tolist()
        != encoder.tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(f"The tokenizer {path} does not encode word by word.")
    return encoder, WorkerSingleton(spark, factory)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a word, with one extra entry for the end offset."""
    candidates = np.flatnonzero(data[1:] < 64)
    previous_bytes = data.take(candidates)
    is_boundary = _IS_BOUNDARY.take(
        previous_bytes.astype(np.uint16) << 6 | data[1:].take(candidates)
    )
    non_ascii = np.flatnonzero(previous_bytes >= 0x80)
    is_boundary[non_ascii] &= ~np.isin(
        data[candidates[non_ascii] - 1], _UNICODE_SPACE_BYTES
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:][candidates] = is_boundary
    return is_word_start
