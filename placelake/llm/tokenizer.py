"""Batch tokenization that produces the same token ids and character offsets as the ``tokenizers`` library."""

import json
import os
import re
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from placelake.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# Visible characters classified the same in all Unicode versions: Latin, Greek, Cyrillic, punctuation, kana, Han, Hangul.
_SAFE_CHAR_RANGES = "!-~¡-ɏΑ-ΡΣ-ώЀ-џ‐-‧ぁ-ん一-龥가-힣"
_PLAIN_WORD_PATTERN = f"^ [{_SAFE_CHAR_RANGES}][\t\n\r {_SAFE_CHAR_RANGES}]*$"
_MAX_PLAIN_WORD_BYTES = 200


class Encoder:
    """Batch encoder backed by a ``tokenizers`` JSON file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    No special tokens are added, and truncation and padding are disabled. The file is read at construction, and its
    contents are serialized to the executors with the encoder.

    Byte-level BPE never merges across a word's leading space, so for such tokenizers each distinct word in a batch
    is encoded only once. Plain words use ``tiktoken`` with the file's own ranks, which is several times faster. All
    other words, and all other tokenizer types, fall back to ``tokenizers``.
    """

    def __init__(self, path: str | None = None) -> None:
        config_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        self._general = Tokenizer.from_str(config_json)
        self._general.no_truncation()
        self._general.no_padding()
        config = json.loads(config_json)
        self._by_words = _is_plain_byte_level(config)
        if self._by_words:
            self._added = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            ranks = _build_byte_ranks(
                {
                    key: rank
                    for key, rank in config["model"]["vocab"].items()
                    if key not in self._added
                }
            )
            self._fast = tiktoken.Encoding(
                "file", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            token_to_id = ranks | {
                content.encode(): rank for content, rank in self._added.items()
            }
            self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
            self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
            self._opens_word = np.ones(256, bool)
            self._opens_word[
                [
                    *_WHITESPACE_LEAD_BYTES,
                    *(content.encode()[0] for content in self._added),
                ]
            ] = False

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        if not self._by_words:
            return self._general_ids(texts)
        data, text_offsets = to_utf8_buffer(texts)
        space_positions = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions] = self._opens_word[data[space_positions + 1]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, starts, counts = self._word_ids(words.dictionary.cast(pa.string()))
        word_indices = words.indices.to_numpy()
        counts = counts[word_indices]
        return ids[concat_ranges(starts[word_indices], counts)], np.diff(
            counts_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end offsets, and the token count per text.

        Offsets are in code points of the concatenated texts. A token that contains only part of a multi-byte
        character spans the whole character.
        """
        if not self._by_words:
            offsets = [
                self._general.encode(text, add_special_tokens=False).offsets
                for text in texts.to_pylist()
            ]
            counts = np.array(list(map(len, offsets)), np.int64)
            text_starts = np.repeat(
                counts_to_offsets(pc.utf8_length(texts).to_numpy())[:-1], counts
            )
            start, end = (
                np.array(list(chain.from_iterable(offsets)), np.int64).reshape(-1, 2).T
                + text_starts
            )
            return start, end, counts
        ids, counts = self.ids(texts)
        cumulative_chars = np.cumsum(
            to_utf8_buffer(texts)[0] & 0xC0 != 0x80, dtype=np.int32
        )
        byte_offsets = counts_to_offsets(self._token_bytes[ids])
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
            counts,
        )

    def _general_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._general.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.array(
            list(map(len, ids)), np.int64
        )

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct words and return the flattened token ids with each word's start index and token count."""
        lengths = pc.binary_length(words).to_numpy()
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)) & (
            lengths <= _MAX_PLAIN_WORD_BYTES
        )
        for content in self._added:
            is_plain &= ~np.asarray(pc.match_substring(words, content))
        plain_text = pc.binary_join(
            pa.ListArray.from_arrays([0, is_plain.sum()], words.filter(is_plain)), ""
        )[0].as_py()
        plain_ids = self._fast.encode_to_numpy(plain_text, disallowed_special=())
        plain_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[plain_ids]),
            counts_to_offsets(lengths[is_plain]),
        )
        fallback_ids, fallback_counts = self._general_ids(words.filter(~is_plain))
        starts, counts = np.empty((2, len(words)), np.int64)
        starts[is_plain], counts[is_plain] = plain_offsets[:-1], np.diff(plain_offsets)
        starts[~is_plain], counts[~is_plain] = (
            len(plain_ids) + counts_to_offsets(fallback_counts)[:-1],
            fallback_counts,
        )
        return np.concatenate([plain_ids, fallback_ids]), starts, counts


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with the standard pattern, merges in id order and no extras."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [
        config["normalizer"],
        config["post_processor"],
        pre_tokenizer["add_prefix_space"],
    ]
    unsupported_options += [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            re.search(r"\s", token["content"]),
        ]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    base_ids = (
        set(model["vocab"].values())
        - set(merged_ids)
        - {token["id"] for token in config["added_tokens"]}
    )
    return (
        not any(unsupported_options)
        and merged_ids == sorted(set(merged_ids))
        and len(base_ids) == 256
    )


def _build_byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Map each token's raw bytes to its rank.

    Byte-level vocabularies store visible Latin-1 bytes as themselves and remap the rest, in order, from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(zip(count(0x100), remapped_bytes))
    return {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
