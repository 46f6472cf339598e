"""A word-level BPE vocabulary with vectorized encoding and decoding of Arrow columns.

Reads the ``tokenizers`` library's file format and matches its output for tokenizers that lowercase text,
drop whitespace and use an end-of-word suffix. Their tokens never cross whitespace, so texts are split on
whitespace into *chunks*, and each distinct chunk and word is processed only once.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dockhouse.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    to_list_array,
    is_run_start,
    run_bounds,
    from_binary_array,
)

# Token ids are stored in the packed format that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin, Greek, Cyrillic and East Asian letters that compose and lowercase identically in every Unicode
# version, and ASCII punctuation except the apostrophe and the pipe used in special tokens. A chunk of these
# letters followed by this punctuation can skip the full normalizer.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įĲ-žΑ-ΡΣ-ώЀ-џぁ-ゔァ-ヺ一-龥가-힣"
_PLAIN_PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{}~'
_PLAIN_CHUNK_PATTERN = (
    f"^[{PLAIN_LETTERS}]*[{''.join('\\' + mark for mark in _PLAIN_PUNCTUATION)}]*$"
)

# Vectorized merging takes one pass per merge, so longer words are encoded individually.
_MAX_VECTORIZED_WORD_LENGTH = 96
_WORDS_PER_BATCH = 1 << 14


def read_tokenizer(path: str | None = None) -> str:
    """Return a tokenizer file's validated JSON text. Defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or pre_tokenizers[0].get("pattern") != {"Regex": _WORD_PATTERN}
        or not config["model"].get("end_of_word_suffix")
        or config["decoder"]
        or not all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only BPE tokenizers that lower-case, drop white space and mark word ends are supported"
        )
    return tokenizer_json


class Vocabulary:
    """A tokenizer's tokens and merge rules. Token id columns are binary, packed as ``ID_TYPE``."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        model = json.loads(tokenizer_json)["model"]
        vocab = self.tokenizer.get_vocab()
        self.tokens = pa.array(sorted(vocab, key=vocab.get), pa.large_string())
        self.byte_ids, self.last_byte_ids = (
            np.array([vocab[char + suffix] for char in _byte_alphabet()])
            for suffix in ("", model["end_of_word_suffix"])
        )
        pair_keys = np.array(
            [vocab[left] * len(vocab) + vocab[right] for left, right in model["merges"]]
        )
        self.pairs, self.ranks = np.unique(pair_keys, return_index=True)
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in model["merges"]]
        )

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each text, using ``encode_words`` to encode the distinct words."""
        chunks, chunk_indices, bounds = split_chunks(texts)
        is_plain, plain_words = extract_plain_words(chunks)
        words = plain_words.dictionary_encode()
        ids = encode_words(words.dictionary).take(words.indices)
        ids = pc.binary_join_element_wise(
            ids[: len(ids) // 2], ids[len(ids) // 2 :], b""
        )
        ids = interleave_by_mask(
            is_plain, ids, self.encode_slowly(chunks.filter(~is_plain))
        )
        return pc.binary_join(to_list_array(ids.take(chunk_indices), bounds), b"")

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row into space-separated tokens, skipping out-of-vocabulary ids."""
        flat_ids, bounds = from_binary_array(ids, ID_TYPE)
        oov_indices = np.flatnonzero(flat_ids >= len(self.tokens))
        tokens = to_list_array(
            self.tokens.take(np.delete(flat_ids, oov_indices)),
            bounds - np.searchsorted(oov_indices, bounds),
        )
        return pc.binary_join(tokens, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode normalized words by applying the BPE merges in rank order."""
        is_short = pc.binary_length(words).to_numpy() <= _MAX_VECTORIZED_WORD_LENGTH
        short_words = words.filter(is_short)
        batch_starts = range(0, len(short_words) + 1, _WORDS_PER_BATCH)
        merged = pa.concat_arrays(
            [
                self._merge_in_step(short_words[start : start + _WORDS_PER_BATCH])
                for start in batch_starts
            ]
        )
        return interleave_by_mask(
            is_short, merged, self.encode_slowly(words.filter(~is_short))
        )

    def encode_slowly(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _merge_in_step(self, words: pa.Array) -> pa.Array:
        """Run vectorized BPE, applying the leftmost lowest-rank merge in every word on each pass."""
        byte_values, bounds = from_binary_array(words, "u1")
        word_indices = np.repeat(np.arange(len(words)), np.diff(bounds))
        is_word_end = np.roll(is_run_start(word_indices), -1)
        ids = np.where(
            is_word_end, self.last_byte_ids[byte_values], self.byte_ids[byte_values]
        )
        no_merge_rank = len(self.merged_ids)
        ranks = np.full(len(ids), no_merge_rank)
        stale_positions = np.arange(len(ids))
        while len(stale_positions):
            next_positions = (stale_positions + 1) % len(ids)
            pair_keys = ids[stale_positions] * len(self.tokens) + ids[next_positions]
            pair_indices = np.searchsorted(self.pairs, pair_keys).clip(
                max=len(self.pairs) - 1
            )
            ranks[stale_positions] = np.where(
                (self.pairs[pair_indices] == pair_keys) & ~is_word_end[stale_positions],
                self.ranks[pair_indices],
                no_merge_rank,
            )

            candidates = np.flatnonzero(ranks < no_merge_rank)
            group_starts = run_bounds(word_indices[candidates])[:-1]
            merge_positions = (
                np.minimum.reduceat(ranks[candidates] << 32 | candidates, group_starts)
                & 0xFFFFFFFF
            )
            ids[merge_positions + 1] = self.merged_ids[ranks[merge_positions]]
            remaining = np.delete(np.arange(len(ids)), merge_positions)
            ids = ids[remaining]
            ranks = ranks[remaining]
            word_indices = word_indices[remaining]
            is_word_end = is_word_end[remaining]
            merge_positions -= np.arange(len(merge_positions))
            stale_positions = np.concatenate([merge_positions - 1, merge_positions])
        return to_binary_array(
            ids.astype(ID_TYPE),
            lengths_to_bounds(np.bincount(word_indices, minlength=len(words))),
        )


def split_chunks(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Split on whitespace and return the distinct chunks, dictionary indices and per-text bounds into the indices."""
    chunk_lists = pc.ascii_split_whitespace(texts)
    chunks = chunk_lists.flatten().dictionary_encode()
    return chunks.dictionary, chunks.indices, chunk_lists.offsets.to_numpy()


def extract_plain_words(chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of plain chunks and their words: all lowercased letter parts, then all punctuation parts."""
    is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN).to_numpy(
        zero_copy_only=False
    )
    plain_chunks = chunks.filter(is_plain)
    letters = pc.ascii_rtrim(plain_chunks, _PLAIN_PUNCTUATION)
    byte_values, bounds = from_binary_array(plain_chunks, "u1")
    split_offsets = np.column_stack(
        [bounds[:-1] + pc.binary_length(letters).to_numpy(), bounds[1:]]
    )
    punctuation = to_binary_array(byte_values, np.append(0, split_offsets)).take(
        np.arange(1, split_offsets.size, 2)
    )
    return is_plain, pa.concat_arrays(
        [pc.utf8_lower(letters), punctuation.cast(letters.type)]
    )


def interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, else the next unused one from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]
