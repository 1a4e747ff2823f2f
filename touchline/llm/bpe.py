"""BPE encoding and decoding, using vectorized merge rounds in numpy.

The symbols of many words are stored in one flat array. Each round merges the lowest-ranked pair in
every word and looks up the ranks of the new pairs by binary search over the sorted pair keys. Very
long words merge at many positions per round, so word length barely affects the number of rounds.

Anything other than a plain word is first normalized and pre-tokenized by the `tokenizers` library,
because the result depends on the version of its Unicode tables.

All operators are row-wise and require no shuffle: duplicate rows are preserved, empty input gives
empty output, and other columns pass through unless a result column (including `prefix`) has the
same name. Nulls are treated as empty text or an empty id sequence. Texts are never truncated.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
)
from touchline.llm.columns import (
    text_or_empty,
    with_struct_fields,
    with_prefixed_columns,
)
from touchline.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    SegmentEncoder,
    load_tokenizer,
    broadcast_tokenizer,
    unpack_ids,
)

_NO_MERGE = np.iinfo(np.int32).max
# Matches a single word of Latin or Cyrillic letters that normalization only lowercases.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įЀ-џ]+$"


def encode(
    docs: DataFrame, tokenizer_file: str, *, text_column: str = "text", prefix: str = ""
) -> DataFrame:
    """Add `ids`, the packed token ids of each text. Special token strings map to their own ids."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    ids = map_slices(
        text_or_empty(text_column),
        lambda: build_text_encoder(tokenizer_bc.value),
        "binary",
    )
    return with_prefixed_columns(docs, prefix, {"ids": ids})


def decode(
    df: DataFrame, tokenizer_file: str, *, ids_column: str = "ids", prefix: str = ""
) -> DataFrame:
    """Decode packed token ids into `decoded`, keeping special tokens and dropping unknown ids."""
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer_file)
    decoded = map_slices(col(ids_column), lambda: Decoder(tokenizer_bc.value), "string")
    return with_prefixed_columns(df, prefix, {"decoded": decoded})


def round_trip(
    docs: DataFrame, tokenizer_file: str, *, text_column: str = "text", prefix: str = ""
) -> DataFrame:
    """Add `ids` and `decoded` as `encode` and `decode` would, with one Python worker per task."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def build_mapper():
        encoder = build_text_encoder(tokenizer_bc.value)
        decoder = Decoder(tokenizer_bc.value)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return encode_and_decode

    result = map_slices(
        text_or_empty(text_column), build_mapper, "struct<ids: binary, decoded: string>"
    )
    return with_struct_fields(docs, prefix, result)


class MergeTable:
    """BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.T
        self._reach = _max_token_length(merges)
        ranks = np.arange(len(merges))
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, self._merged, ranks)
        # Merging all occurrences of a pair at once only matches sequential merging if each token
        # is created before it is used.
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word and return the merged symbols and their word ids.

        `word_ids` must be sorted in ascending order.
        """
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            lengths = np.diff(starts, append=len(word_ids))
            is_active = np.repeat(
                np.minimum.reduceat(ranks, starts) != _NO_MERGE, lengths
            )
            finished.append((symbols[~is_active], word_ids[~is_active]))
            pair_idx = _due_pairs(ranks, self._lowest_in_reach(ranks, word_ids, starts))
            merged = self._merged[ranks[pair_idx]]
            is_active[pair_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            merged_idx = np.searchsorted(active_idx, pair_idx)
            symbols[merged_idx] = merged
            changed_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[changed_idx] = self._pair_ranks(symbols, word_ids, changed_idx)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _lowest_in_reach(
        self, ranks: np.ndarray, word_ids: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return the minimum rank in each pair's neighborhood within its word.

        The neighborhood extends at least the maximum token length in each direction. Only an
        earlier merge can consume one of the pair's symbols, and its token would have to originate
        from a lower-ranked pair within that distance.
        """
        is_block_start = np.zeros(len(ranks), bool)
        is_block_start[word_starts] = is_block_start[:: self._reach] = True
        block_starts = np.flatnonzero(is_block_start)
        min_ranks = np.minimum.reduceat(ranks, block_starts)
        inner_boundaries = np.flatnonzero(np.diff(word_ids[block_starts]) == 0)
        boundary_min = np.minimum(
            min_ranks[inner_boundaries], min_ranks[inner_boundaries + 1]
        )
        for block_idx in (inner_boundaries, inner_boundaries + 1):
            min_ranks[block_idx] = np.minimum(min_ranks[block_idx], boundary_min)
        return np.repeat(min_ranks, np.diff(block_starts, append=len(ranks)))

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index in `left_idx`."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = symbols[left_idx] << 32 | symbols[right_idx]
        key_idx = np.searchsorted(self._keys, keys)
        same_word = (right_idx > left_idx) & (word_ids[right_idx] == word_ids[left_idx])
        return np.where(
            same_word & (self._keys[key_idx] == keys), self._ranks[key_idx], _NO_MERGE
        )


def _max_token_length(merges: np.ndarray) -> int:
    """Return the maximum token length, measured in unmerged symbols."""
    lengths: dict[int, int] = {}
    for left, right, merged in merges.tolist():
        lengths[merged] = max(
            lengths.get(merged, 0), lengths.get(left, 1) + lengths.get(right, 1)
        )
    return max(lengths.values(), default=1)


def _due_pairs(ranks: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """Return the indices of pairs that rank lowest in their neighborhood and can merge this round.

    In a run of identical pairs, as in "aaaa", every other pair merges, starting with the first.
    This depends on where the run starts, so the whole run is deferred until its first pair can
    merge.
    """
    pair_idx = np.flatnonzero((ranks == lowest) & (ranks != _NO_MERGE))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_idx, prepend=-2) > 1, pair_idx, 0)
    )
    has_valid_start = (run_starts == 0) | (ranks[run_starts - 1] != ranks[run_starts])
    return pair_idx[has_valid_start & ((pair_idx - run_starts) % 2 == 0)]


def _bytes_to_unicode() -> list[str]:
    """Map printable non-space bytes to themselves and the rest to code points from U+0100 up."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def build_text_encoder(tokenizer_json: str) -> SegmentEncoder:
    """Build a callable that encodes an array of texts as packed ids, for use within one task."""
    return SegmentEncoder(Encoder(tokenizer_json))


class Encoder:
    """Encodes an array of UTF-8 segments as packed ids, batching merge rounds across segments."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        if model["continuing_subword_prefix"] or model.get("ignore_merges"):
            raise ValueError("subword prefixes and ignore_merges are not supported")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        chars = _bytes_to_unicode()
        suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = np.array([vocabulary[char] for char in chars])
        self._last_ids = np.array([vocabulary[char + suffix] for char in chars])
        self._to_bytes = {ord(char): byte for byte, char in enumerate(chars)}

        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = load_tokenizer(
            json.dumps({**config, "model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, segments: pa.Array) -> pa.Array:
        texts = segments.view(pa.string())
        is_plain = np.array(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
        ids = [
            self._encode_plain(texts.filter(is_plain)),
            self._encode_any(segments.filter(~is_plain)),
        ]
        order = np.argsort(~is_plain, kind="stable")
        return pa.concat_arrays(ids).take(np.argsort(order, kind="stable"))

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        if self._normalizer is not None:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        return self._merge(words, np.arange(len(words) + 1), {})

    def _encode_any(self, segments: pa.Array) -> pa.Array:
        words, segment_offsets, special_ids = [], [0], {}
        for segment in segments.to_pylist():
            for part in self._specials.split(segment.decode(errors="replace")):
                if part in self._special_ids:
                    # Use a single-symbol word as a placeholder for the special token.
                    special_ids[len(words)] = self._special_ids[part]
                    words.append(b"!")
                else:
                    words += self._words(part)
            segment_offsets.append(len(words))
        return self._merge(
            pa.array(words, pa.binary()), np.array(segment_offsets), special_ids
        )

    def _words(self, text: str) -> list[bytes]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        pre_tokens = self._pre_tokenizer.pre_tokenize_str(text)
        return [
            word.translate(self._to_bytes).encode("latin-1") for word, _ in pre_tokens
        ]

    def _merge(
        self, words: pa.Array, segment_offsets: np.ndarray, special_ids: dict[int, int]
    ) -> pa.Array:
        """Return the packed ids of each segment. `segment_offsets` are indices into `words`."""
        data, offsets = flatten_bytes(words)
        last_byte_idx = offsets[1:] - 1
        symbols = self._inner_ids[data]
        symbols[last_byte_idx] = self._last_ids[data[last_byte_idx]]
        symbols[last_byte_idx[list(special_ids)]] = list(special_ids.values())
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))
        ids, word_ids = self._merges.apply(symbols, word_ids)
        return to_binary_array(
            ids.astype(TOKEN_ID_DTYPE), np.searchsorted(word_ids, segment_offsets)
        )


class Decoder:
    """Decodes packed ids to text.

    Tokens are concatenated as bytes if a byte-level decoder is configured, and joined with spaces
    otherwise.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._byte_level = config["decoder"] is not None
        if self._byte_level and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"the decoder {config['decoder']['type']} is not supported"
            )
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        tokens = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._byte_level
                else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack_ids(packed_ids)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(np.array(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens)
        joined = pc.binary_join(token_lists, b"" if self._byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
