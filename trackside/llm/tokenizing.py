"""Byte-pair (BPE) tokenization with a cache, so each distinct text chunk is encoded only once.

The supported tokenizers never merge a run of letters with what follows it. A text can therefore be
split into independently encoded *chunks*, most of which repeat across a corpus. Depending on the
tokenizer, whitespace is either dropped or attached to the next chunk.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models

from trackside.llm.arrays import segment_sums
from trackside.llm.blocks import (
    TextBlock,
    Words,
    ascii_lower,
    binary_array,
    is_non_whitespace,
    in_ascii_range,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Larger blocks have a higher share of duplicate chunks.
TOKEN_BLOCK_BYTES = 4 << 20
# Memory budget for each of the two cache generations, and the overhead per entry.
_CACHE_GENERATION_BYTES = 112 << 20
_CACHE_ENTRY_BYTES = 130
# The Latin, Greek and Cyrillic Unicode blocks, whose letters do not combine with one another.
_PLAIN_CODE_POINTS = range(0x530)
# Mixes letters, digits, punctuation and whitespace to check tokenizer compatibility.
_PROBE_TEXT = "We'll  see:\n(Café) isn't x2y,\t3.14--ok?! "


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a JSON file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` unless it is a byte-level BPE that splits words like GPT-2 or CLIP.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_chunked_encoding(tokenizer):
        raise ValueError(
            f"{path} is not a byte-pair tokenizer that encodes word by word"
        )
    return tokenizer


def _supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    if (
        not isinstance(model, models.BPE)
        or model.continuing_subword_prefix
        or model.dropout
    ):
        return False
    chunked_ids, _ = Encoder(tokenizer).encode(TextBlock(pa.array([_PROBE_TEXT])))
    return (
        chunked_ids.tolist()
        == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    )


class WordPreTokenizer:
    """Normalizes text and splits it into independently encoded words in the model's alphabet."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        probe_words = {
            code_point: self.words(f"x{chr(code_point)}x")
            for code_point in _PLAIN_CODE_POINTS
        }
        self._letters = {
            code_point: words[0][1:-1]
            for code_point, words in probe_words.items()
            if len(words) == 1 and chr(code_point).isalpha()
        }
        self._plain = re.compile(f" ?[{''.join(map(chr, self._letters))}]+")
        self.space = self._letters[ord(" ")] = "".join(self.words(" x"))[:-1]

    def words(self, text: str) -> list[str]:
        """Split the text into words. It must not contain special tokens."""
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def plain_word(self, chunk: str) -> str | None:
        """Fast path of ``words`` for a single word of common letters; otherwise return None."""
        return chunk.translate(self._letters) if self._plain.fullmatch(chunk) else None


class ChunkCache:
    """Splits texts into chunks and caches a byte string for each recently used chunk.

    The cost of a block depends only on its own chunks, not on the cache size. When the recent
    generation is full it becomes the older one, whose entries are evicted unless used again.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._recent_bytes = 0
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._specials = [
            special_token.encode().lower() for special_token in special_tokens
        ]
        pre_tokenizer = WordPreTokenizer(tokenizer)
        self._ignores_case = pre_tokenizer.words("AZ") == ["az"]
        self._keeps_space = bool(pre_tokenizer.space)
        # Split between two ASCII characters when exactly one is a letter, except after the
        # apostrophe of a contraction or inside a possible special token.
        self._parts = np.zeros((256, 256), bool)
        self._parts[:128, :128] = True
        self._parts[ord("'")] = False
        for special_token in special_tokens:
            for left, right in pairwise(special_token.encode()):
                self._parts[left, right] = False

    def chunks(self, block: TextBlock) -> Words:
        """Split the block's texts into chunks, lowercased if that does not affect the encoding."""
        if self._ignores_case:
            lowercased = ascii_lower(block)
            text = lowercased.data.tobytes()
            block = (
                block
                if any(special_token in text for special_token in self._specials)
                else lowercased
            )
        data = block.data
        is_letter = in_ascii_range(data | 0x20, "a", "z")
        is_non_space = data > ord(" ")
        transitions = np.flatnonzero(
            (is_letter[1:] != is_letter[:-1]) & is_non_space[1:] & is_non_space[:-1]
        )
        split_offsets = (
            transitions[self._parts[data[transitions], data[transitions + 1]]] + 1
        )
        if not self._keeps_space:
            return Words(block, cuts=split_offsets)
        space_offsets = (
            np.flatnonzero(
                in_ascii_range(data[:-1], "!", "~") & ~is_non_whitespace(data[1:])
            )
            + 1
        )
        return Words(
            block, np.ones(len(data), bool), np.append(split_offsets, space_offsets)
        )

    def values(
        self, chunks: Words, compute: Callable[[list[str]], Iterable[bytes]]
    ) -> TextBlock:
        """Return each chunk's value. ``compute`` receives the cache misses in sorted order."""
        offsets = np.concatenate([[0], np.cumsum(chunks.ends - chunks.starts)])
        dict_encoded = binary_array(
            chunks.block.data[chunks.inside], offsets
        ).dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        chunk_values = list(map(self._recent.get, distinct_chunks))
        miss_indices = [idx for idx, value in enumerate(chunk_values) if value is None]
        loaded_values = self._remember(
            [distinct_chunks[idx] for idx in miss_indices], compute
        )
        for idx, value in zip(miss_indices, loaded_values, strict=True):
            chunk_values[idx] = value
        return TextBlock(
            pa.array(chunk_values, pa.large_binary()).take(dict_encoded.indices)
        )

    def _remember(
        self, chunks: list[bytes], compute: Callable[[list[str]], Iterable[bytes]]
    ) -> Iterable[bytes]:
        """Add distinct chunks to the recent generation and return their values."""
        entries = dict(zip(chunks, map(self._older.get, chunks), strict=True))
        misses = sorted(chunk for chunk, value in entries.items() if value is None)
        entries.update(
            zip(misses, compute([chunk.decode() for chunk in misses]), strict=True)
        )
        self._recent.update(entries)
        self._recent_bytes += sum(
            map(len, [*entries, *entries.values()])
        ) + _CACHE_ENTRY_BYTES * len(entries)
        if self._recent_bytes > _CACHE_GENERATION_BYTES:
            self._older, self._recent, self._recent_bytes = self._recent, {}, 0
        return entries.values()


class Encoder:
    """Encodes texts as token ids. Broadcast it so workers reuse their caches across tasks."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._speller = WordPreTokenizer(tokenizer)
        self._memo = ChunkCache(tokenizer)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        chunks = self._memo.chunks(block)
        ids = self._memo.values(chunks, self._encode_chunks)
        return (
            ids.data.view(np.uint32),
            segment_sums(np.diff(ids.bounds), chunks.bounds) // 4,
        )

    def _encode_chunks(self, chunks: list[str]) -> Iterable[bytes]:
        tokenize = self._tokenizer.model.tokenize
        for chunk in chunks:
            if word := self._speller.plain_word(chunk):
                ids = [token.id for token in tokenize(word)]
            else:
                ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
            yield array("I", ids).tobytes()
