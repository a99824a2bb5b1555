"""Tokenization that exactly matches the ``tokenizers`` library while encoding each distinct word only once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillcast.llm.arrays import (
    unpack_binary_array,
    unpack_list_array,
    to_binary_array,
    to_list_array,
)

WORD_CACHE_BYTES = 24 << 20

# Python's memory overhead for a dictionary entry and its two byte strings, excluding their contents.
_ENTRY_BYTES = 120

_PROBE_TEXT = "It's  a test,\n\n with 12.5 e\u0301clairs... of the\u00a0 ΟΔΟΣ. x.y\t \nEnd camelCase Größe!\nÀ la\nfin "
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&)*,.:;?"))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents so that executors need no local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class TokenIdCache:
    """Caches token ids by byte string until ``max_bytes`` is reached. After that, misses are encoded once per call."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int,
        initial: Mapping[bytes, bytes] | None = None,
    ):
        self.encode = encode
        self.room = max_bytes
        self.known = dict(initial or {})

    def __call__(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all spans and the per-span offsets."""
        dict_encoded = spans.dictionary_encode()
        keys = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self.known.get, keys))
        misses = [idx for idx, ids in enumerate(token_ids) if ids is None]
        for idx, ids in zip(misses, self.encode([keys[idx] for idx in misses])):
            token_ids[idx] = ids
            if self.room > 0:
                self.known[keys[idx]] = ids
                self.room -= len(keys[idx]) + len(ids) + _ENTRY_BYTES
        data, offsets = unpack_binary_array(
            pa.array(token_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(np.int32), offsets // 4


class WordEncoder:
    """Encodes text without added special tokens, truncation or padding.

    Texts are split at boundaries that a word-splitting tokenizer would use anyway. If a probe text shows that the
    tokenizer uses context across those boundaries, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize = tokenizer.model.tokenize
        char_map = _probe_latin1_normalization(tokenizer)

        def encode_text(text: bytes) -> bytes:
            return array(
                "i", tokenizer.encode(text.decode(), add_special_tokens=False).ids
            ).tobytes()

        def encode_word(word: bytes) -> bytes:
            """Encode a word. Runs of Latin letters go directly to the model, which is several times faster."""
            if _PLAIN_WORD.fullmatch(decoded := word.decode()):
                return array(
                    "i", [token.id for token in tokenize(decoded.translate(char_map))]
                ).tobytes()
            return encode_text(word)

        self.splits_words = True
        self.memo = TokenIdCache(partial(map, encode_word), WORD_CACHE_BYTES)
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
                _PROBE_TEXT,
            ]
        )
        if self.encode(*unpack_binary_array(pa.array([probe])))[
            0
        ].tobytes() != encode_text(probe.encode()):
            self.splits_words = False
            self.memo = TokenIdCache(partial(map, encode_text), WORD_CACHE_BYTES)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split offsets: text boundaries, and word ends followed by a space, newline or punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_words:
            padded = np.pad(data, (3, 0))
            # All non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
            after_non_space = (
                (padded[2:-1] > ord(" "))
                & (padded[1:-2] != 0xC2)
                & (padded[:-3] - 0xE1 > 2)
            )
            is_letter = (data | 32) - ord("a") < 26
            ends_line = after_non_space & (data == ord("\n"))
            is_boundary[:-1] = ends_line | (after_non_space & (data == ord(" ")))
            is_boundary[1:-1] |= (is_letter[:-1] & _IS_PUNCTUATION[data[1:]]) | (
                ends_line[:-1] & is_letter[1:]
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of UTF-8 texts into token ids and per-text offsets."""
        boundaries = self.cuts(data, offsets)
        ids, word_offsets = self.memo(to_binary_array(data, boundaries))
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]


def _probe_latin1_normalization(tokenizer: Tokenizer) -> list[str]:
    """Return the normalized, pre-tokenized form of each Latin-1 character when it precedes a letter."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def preprocess(text: str) -> str:
        text = normalizer.normalize_str(text) if normalizer is not None else text
        pieces = (
            pre_tokenizer.pre_tokenize_str(text)
            if pre_tokenizer is not None
            else [(text, None)]
        )
        return "".join(piece for piece, _ in pieces)

    return [preprocess(f"{chr(code)}a")[:-1] for code in range(256)]


class Decoder:
    """Decodes lists of token ids to text. Special tokens are kept, and out-of-vocabulary ids are skipped."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        max_id = max(tokenizer.get_vocab().values())
        self.tokens = pa.array(
            [tokenizer.id_to_token(token_id) for token_id in range(max_id + 1)]
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = unpack_list_array(id_lists)
        all_in_vocab = not self.tokens.null_count and ids.max(initial=0) < len(
            self.tokens
        )
        if self.tokenizer.decoder is None and all_in_vocab:
            return pc.binary_join(to_list_array(self.tokens.take(ids), offsets), " ")
        rows = [row.tolist() for row in np.split(ids, offsets[1:-1])]
        return pa.array(
            self.tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string()
        )
