"""Batched byte-level BPE tokenization with a per-worker cache of encoded words."""

import json
import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from tallyhouse.llm.batches import flatten_text_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
# Use larger batches than usual so that more words are deduplicated within each batch.
ENCODE_BATCH_BYTES = 1 << 21
ID_TYPE = np.dtype("<u4")

# The cache uses about 40 MB and is retained for the lifetime of the worker.
_WORD_CACHE_SIZE = 250_000
# tiktoken is several times faster on typical words, but only tokenizers handles very long ones.
_LONG_WORD_BYTES = 1000
# The regex that byte-level BPE uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
# Delimits words encoded in one call. It contains a split point, so it cannot occur in a word.
_SEPARATOR = "\x01 \x02"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE ``tokenizers`` definition that can be serialized and sent to executors.

    As in ``tokenizers``, text matching a special token is encoded as that token's id, unless
    ``special_as_text`` is set.
    """

    definition: str = field(repr=False)
    special_as_text: bool = False

    @classmethod
    def load(cls, path: str | None = None, special_as_text: bool = False) -> Self:
        """Load the vocabulary from ``path``, or from :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or its folder in TOKENIZER_DIR")
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or not required_settings.items() <= pre_tokenizer.items()
        ):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        return cls(definition, special_as_text)

    def encoder(self) -> "Encoder":
        """Return the process-wide encoder, whose word cache is reused across tasks."""
        return _shared_encoder(self)


class Encoder:
    """BPE encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    ``size`` is the highest token id plus one, and ``token_bytes`` holds the byte length of each
    token.
    """

    def __init__(self, vocabulary: Vocabulary):
        config = json.loads(vocabulary.definition)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _build_byte_alphabet()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        token_to_id = ranks | {
            token.encode(): rank for token, rank in special_tokens.items()
        }
        self.size = max(token_to_id.values()) + 1
        self.token_bytes = np.zeros(self.size, np.int64)
        self.token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

        allowed_special = {} if vocabulary.special_as_text else special_tokens
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=allowed_special | {_SEPARATOR: self.size},
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in allowed_special)]
        ] = False
        self._vocabulary = vocabulary
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        return self.encode_bytes(*flatten_text_bytes(texts))

    def encode_bytes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, for UTF-8 texts in ``data`` delimited by ``offsets``."""
        # Split at the last space or line feed before a word in the same text; no token crosses it.
        is_split = np.zeros(len(data) + 1, bool)
        whitespace_idx = np.flatnonzero((data[:-1] == 32) | (data[:-1] == 10))
        is_split[whitespace_idx] = self._opens_word[data[whitespace_idx + 1]]
        is_split[offsets - 1] = False
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)

        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._packed_ids(unique_words), pa.large_binary()).take(
            words.indices
        )
        ids, word_offsets = flatten_text_bytes(packed)
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(splits, offsets)] // ID_TYPE.itemsize,
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        cached = list(map(self._known.get, words))
        new_entries = self._merge(
            [word for word, ids in zip(words, cached) if ids is None]
        )
        # Frequent words appear early, so there is no need to evict once the cache is full.
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known.update(new_entries)
        return [
            ids or new_entries.get(word) or self._merge_long(word)
            for word, ids in zip(words, cached)
        ]

    def _merge(self, words: list[bytes]) -> dict[bytes, bytes]:
        short_words = [word for word in words if len(word) < _LONG_WORD_BYTES]
        joined = _SEPARATOR.encode().join([*short_words, b""]).decode(errors="replace")
        ids = np.array(self._merger.encode(joined, allowed_special="all"), ID_TYPE)
        ends = np.flatnonzero(ids == self.size) * ID_TYPE.itemsize
        spans = map(slice, [0, *(ends + ID_TYPE.itemsize).tolist()], ends.tolist())
        return dict(zip(short_words, map(ids.tobytes().__getitem__, spans)))

    def _merge_long(self, word: bytes) -> bytes:
        encoding = self._general.encode(
            word.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.encode_special_tokens = self._vocabulary.special_as_text
        return tokenizer


_shared_encoder = lru_cache(maxsize=2)(Encoder)


def _build_byte_alphabet() -> dict[int, int]:
    """Map vocabulary placeholder characters (U+0100 onward) to space and non-printable bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 0x100))
