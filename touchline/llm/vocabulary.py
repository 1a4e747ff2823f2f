"""Tokenizer loading and text encoding with a word-level cache.

Token ids are passed between operators as binary values of packed little-endian unsigned 32-bit
integers. This format is compact and is the one that training data loaders memory-map.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from touchline.llm.batches import to_binary_array, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 24 << 20

# The pre-tokenizer pattern and normalizers exactly as they appear in word-end BPE files.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# A boundary is stable if the text on each side can always be encoded independently. BPE never
# merges across pre-tokenizer words. Neither supported word pattern uses lookbehind or lets a word
# contain whitespace after non-whitespace, or punctuation after a letter or digit.
# Not all letters are safe: normalization expands some, like İ, to a letter and a combining mark.
_PUNCTUATION = '.,;:!?/+"'
_STABLE_CHARS = "0-9A-Za-zÀ-ÖØ-öø-įЀ-џぁ-ゖァ-ヺ一-龥가-힣"
STABLE_BOUNDARY = re.compile(
    rf"(?<=\S)(?=[ \n])|(?<=[{_STABLE_CHARS}])(?=[{_PUNCTUATION}，。、])"
)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
_ENDS_WORD = _build_byte_mask(f"{_PUNCTUATION}\n".encode())
_MAY_START_WHITE_SPACE = _build_byte_mask(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a `tokenizers` JSON file to the executors; its size is independent of the corpus.

    Raises ValueError if the tokenizer has no known stable boundaries.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    if not _has_stable_boundaries(json.loads(tokenizer_json)):
        raise ValueError(f"{path} is neither a byte-level nor a word-end BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def _has_stable_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"] or {}
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step]:
            is_supported = step.get("use_regex", True) and not normalizer
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            is_supported = (
                pattern == _WORD_PATTERN
                and normalizer.get("normalizers") == _WORD_NORMALIZERS
            )
        case _:
            is_supported = False
    may_cross_boundary = any(
        any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        or " " in token["content"]
        or STABLE_BOUNDARY.search(token["content"])
        for token in config["added_tokens"]
    )
    model = config["model"]
    return (
        is_supported
        and not may_cross_boundary
        and model["type"] == "BPE"
        and not model["dropout"]
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON for use in one task, with truncation and padding disabled."""
    # Each task has one core; by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class SegmentEncoder:
    """Text encoder that splits at stable boundaries and caches the ids of each distinct segment.

    Segments are about one word long, so most are cache hits. `encode_segments` converts cache
    misses to packed token ids. The cache is cleared when it exceeds `CACHE_BYTES`.
    """

    def __init__(self, encode_segments: Callable[[pa.Array], pa.Array]):
        self._encode_segments = encode_segments
        self._segments = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, treating null as an empty string."""
        data, text_offsets = flatten_bytes(texts)
        segment_offsets = _find_segment_offsets(data, text_offsets)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(segment_offsets, text_offsets)]
        )

    def _ids_of(self, unique_segments: pa.Array) -> pa.Array:
        if self._segments.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._segments = self._ids = pa.array([], pa.binary())
        cache_indices = np.array(
            pc.index_in(unique_segments, self._segments).fill_null(-1)
        )
        cache_misses = unique_segments.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
                len(cache_misses)
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_segments(cache_misses)]
            )
            self._segments = pa.concat_arrays([self._segments, cache_misses])
        return self._ids.take(cache_indices)


def _find_segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of stable boundaries detectable from two bytes.

    The latter are punctuation or a newline after a letter or digit, and the last space of a run,
    which starts a word.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_offsets] = ~_MAY_START_WHITE_SPACE[data[space_offsets + 1]]
    before_delimiters = np.flatnonzero(_ENDS_WORD[data[1:]])
    is_boundary[before_delimiters + 1] = _ALPHANUMERIC[data[before_delimiters]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack token ids into a flat array and return it with each input value's offset."""
    data, offsets = flatten_bytes(packed_ids)
    if (offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("token ids must be packed as four bytes each")
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
