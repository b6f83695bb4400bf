"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text changes how its last word is encoded, so prefix counts cannot be derived from the
full text's tokens and are not even monotonic. However, a token sequence is a valid byte-pair
encoding (BPE) if and only if every adjacent pair re-encodes to itself. Each prefix of a word
therefore has exactly one last token that is compatible with the last token of the preceding prefix,
and its count is that prefix's count plus one. Truncation and token budget queries become lookups.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    get,
    least,
    lit,
    octet_length,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer

from trackside.llm.blocks import TextBlock, map_text_blocks, is_char_start
from trackside.llm.corpus import with_struct_fields, text_bytes, valid_utf8_text
from trackside.llm.shipping import shared
from trackside.llm.tokenizing import (
    TOKEN_BLOCK_BYTES,
    ChunkCache,
    WordPreTokenizer,
    load_tokenizer,
)

_PAIR_CACHE_SIZE = 300_000
# When a word is extended incrementally, at most this many trailing symbols can change.
_LONG_WORD_THRESHOLD = 64
# Placeholder for a special token: a single-symbol word always encodes to one token.
_SINGLE_TOKEN_TEXT = "!"
# Pre-tokenization of apostrophes and repeated whitespace depends on the text that follows.
_RETOKENIZE_PATTERN = re.compile(r"'|\s\s")


def count_tokens(
    docs: DataFrame, limit: int = 2048, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and the truncation point for the token limit.

    The longest prefix with at most ``limit`` tokens has ``fitting_chars`` characters and
    ``fitting_tokens`` tokens. ``tokenizer_path`` is passed to ``load_tokenizer``. No special tokens
    are added, but a special token that appears literally in a text counts as that token.

    Rows are processed independently, so null ids, duplicate ids and duplicate rows are preserved.
    Null text is treated as empty (0 tokens). Texts are counted in full regardless of length.
    Existing columns are preserved unless an output column has the same name.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    counter = _broadcast_counter(docs, tokenizer_path)

    def count_block_tokens(block: TextBlock) -> dict[str, np.ndarray]:
        counts, offsets = counter.value.prefix_counts(block)
        cutoffs = offsets[1:] - 1
        totals = counts[cutoffs]
        for text_idx in np.flatnonzero(totals > limit):
            text_counts = counts[offsets[text_idx] : offsets[text_idx + 1]]
            cutoffs[text_idx] = (
                offsets[text_idx] + np.flatnonzero(text_counts <= limit)[-1]
            )
        return {
            "n_tokens": totals,
            "over_limit": totals > limit,
            "fitting_chars": cutoffs - offsets[:-1],
            "fitting_tokens": counts[cutoffs],
        }

    schema = (
        "n_tokens long, over_limit boolean, fitting_chars long, fitting_tokens long"
    )
    sized_df = docs.withColumn("n_bytes", octet_length(text_bytes()).cast("long"))
    return with_struct_fields(
        sized_df,
        map_text_blocks(
            valid_utf8_text(), count_block_tokens, schema, TOKEN_BLOCK_BYTES
        ),
    )


def with_prefix_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``prefix_tokens``, whose element ``i`` is the token count of the first ``i`` characters.

    Once it is stored, ``tokens_in_prefix`` and ``truncate_to_budget`` work for any budget without a
    tokenizer. Nulls and duplicates are handled as in ``count_tokens``; empty text yields ``[0]``.
    """
    counter = _broadcast_counter(docs, tokenizer_path)

    def compute_prefix_counts(block: TextBlock) -> dict[str, pa.Array]:
        counts, offsets = counter.value.prefix_counts(block)
        return {
            "prefix_tokens": pa.ListArray.from_arrays(offsets.astype(np.int32), counts)
        }

    schema = "prefix_tokens array<int>"
    return with_struct_fields(
        docs,
        map_text_blocks(
            valid_utf8_text(), compute_prefix_counts, schema, TOKEN_BLOCK_BYTES
        ),
    )


def tokens_in_prefix(characters: Column | int) -> Column:
    """Look up in ``prefix_tokens`` the token count of the text truncated to ``characters``."""
    return get("prefix_tokens", least(lit(characters), size("prefix_tokens") - 1))


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest text prefix with at most ``budget`` tokens, using ``prefix_tokens``."""
    valid_lengths = transform(
        "prefix_tokens", lambda count, length: when(count <= budget, length)
    )
    return F.left(valid_utf8_text(), array_max(valid_lengths))


def _broadcast_counter(
    docs: DataFrame, tokenizer_path: str | None
) -> Broadcast[PrefixCounter]:
    return shared(docs.sparkSession, PrefixCounter(load_tokenizer(tokenizer_path)))


class _WordDPTable:
    """Dynamic programming table over a word's symbols. The next word reuses common prefix rows."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model
        self._suffix = self._model.end_of_word_suffix or ""
        self._spellings = {
            token.removesuffix(self._suffix) for token in tokenizer.get_vocab()
        }
        self._fits: dict[str, int] = {}
        self._word = ""
        # Per prefix: the last token and count if the word continues, and the count if it ends.
        self._last = [""]
        self._inner = [0]
        self._final = [0]

    def counts(self, word: str) -> list[int]:
        """Return each prefix's token count as a standalone word. The next call mutates the list."""
        prev_word = self._word
        last_tokens = self._last
        inner_counts = self._inner
        final_counts = self._final
        common_len = 0
        min_len = min(len(word), len(prev_word))
        if (
            min_len > _LONG_WORD_THRESHOLD
            and word[: min_len - _LONG_WORD_THRESHOLD]
            == prev_word[: min_len - _LONG_WORD_THRESHOLD]
        ):
            common_len = min_len - _LONG_WORD_THRESHOLD
        while common_len < min_len and word[common_len] == prev_word[common_len]:
            common_len += 1
        del (
            last_tokens[common_len + 1 :],
            inner_counts[common_len + 1 :],
            final_counts[common_len + 1 :],
        )
        self._word, vocab, get_cached_flags = word, self._spellings, self._fits.get
        for end in range(common_len + 1, len(word) + 1):
            found_flags = 0
            for start in range(end - 1, -1, -1):
                token = word[start:end]
                if token not in vocab:
                    continue
                flags = get_cached_flags(f"{last_tokens[start]} {token}")
                if flags is None:
                    flags = self._fit(last_tokens[start], token)
                if flags & 1:
                    last_tokens.append(token)
                    inner_counts.append(inner_counts[start] + 1)
                if flags & 2:
                    final_counts.append(inner_counts[start] + 1)
                found_flags |= flags
                if found_flags == 3:
                    break
        return final_counts

    def _fit(self, left: str, right: str) -> int:
        """Return a bitmask: 1 if ``right`` can follow ``left`` mid-word, 2 if at the word's end."""

        def encodes_as(text: str, last_token: str) -> bool:
            tokens = [token.value for token in self._model.tokenize(text)]
            return tokens == ([left, last_token] if left else [last_token])

        if len(self._fits) > _PAIR_CACHE_SIZE:
            self._fits.clear()
        # A space is out of vocabulary, so it absorbs the end-of-word suffix and is dropped.
        valid_mid_word = encodes_as(f"{left}{right} ", right)
        flags = valid_mid_word + 2 * encodes_as(left + right, right + self._suffix)
        self._fits[f"{left} {right}"] = flags
        return flags


class PrefixCounter:
    """Counts tokens for every prefix. Broadcast it so workers reuse their caches across tasks."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._speller = WordPreTokenizer(tokenizer)
        self._table = _WordDPTable(tokenizer)
        self._memo = ChunkCache(tokenizer)
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        # Lookback window: how far back a character can affect pre-tokenization.
        self._reach = max([3, *map(len, special_tokens)]) + 1
        self._symbols: dict[str, str] = {}

    def prefix_counts(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts of all prefixes (including empty ones) and per-text offsets."""
        chunks = self._memo.chunks(block)
        is_start = is_char_start(block.data)
        char_offsets = block.bounds - np.searchsorted(
            np.flatnonzero(~is_start), block.bounds
        )
        in_chunk = np.insert(chunks.inside[is_start], char_offsets[:-1], False)
        offsets = char_offsets + np.arange(len(char_offsets))
        counts = np.zeros(len(in_chunk), np.int32)
        counts[in_chunk] = self._memo.values(chunks, self._steps).data.view(np.int16)
        np.cumsum(counts, out=counts)
        counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
        return counts, offsets

    def _steps(self, chunks: list[str]) -> Iterator[bytes]:
        """Yield the per-character token count deltas of each chunk."""
        for chunk in chunks:
            counts = self._regular_counts(chunk) or self._irregular_counts(chunk)
            yield array("h", map(sub, counts[1:], counts)).tobytes()

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize the text into words, replacing special tokens with a placeholder."""
        words = []
        for part in self._special.split(text):
            words += [*self._speller.words(part), _SINGLE_TOKEN_TEXT]
        return words[:-1]

    def _regular_counts(self, chunk: str) -> list[int] | None:
        """Return prefix counts if all prefixes share the chunk's word boundaries, else None."""
        plain_word = self._speller.plain_word(chunk)
        if plain_word and chunk.isascii():
            return self._table.counts(plain_word)
        words = [plain_word] if plain_word else self._words(chunk)
        char_symbols = list(map(self._symbols.get, chunk))
        if None in char_symbols:
            self._symbols.update(
                {char: "".join(self._words(char)) for char in set(chunk)}
            )
            char_symbols = [self._symbols[char] for char in chunk]
        if _RETOKENIZE_PATTERN.search(chunk) or "".join(char_symbols) != "".join(words):
            return None
        counts_by_symbol = [0]
        for word in words:
            base_count = counts_by_symbol.pop()
            counts_by_symbol += [
                base_count + count for count in self._table.counts(word)
            ]
        return [
            counts_by_symbol[offset]
            for offset in accumulate(map(len, char_symbols), initial=0)
        ]

    def _irregular_counts(self, chunk: str) -> list[int]:
        """Return prefix counts when later characters can change how earlier ones are split.

        This happens with contractions, whitespace, combining marks and special tokens. Only a
        trailing window is pre-tokenized again. ``committed_count`` counts the tokens of complete
        words before the window, and ``word_prefix`` is the start of the word the window continues.
        """
        counts = [0]
        committed_count = 0
        word_prefix = ""
        start = 0
        for end in range(1, len(chunk) + 1):
            words = self._words(chunk[start:end]) or [""]
            words[0] = word_prefix + words[0]
            tokens_per_word = [self._table.counts(word)[-1] for word in words]
            counts.append(committed_count + sum(tokens_per_word))
            next_start = end - self._reach
            if next_start > start and not unicodedata.combining(chunk[next_start]):
                tail_words = self._words(chunk[next_start:end])
                tail_idx = len(words) - len(tail_words)
                if not tail_words:
                    committed_count = counts[-1]
                    word_prefix = ""
                    start = next_start
                elif (
                    tail_idx >= 0
                    and words[tail_idx + 1 :] == tail_words[1:]
                    and words[tail_idx].endswith(tail_words[0])
                ):
                    committed_count += sum(tokens_per_word[:tail_idx])
                    word_prefix = words[tail_idx].removesuffix(tail_words[0])
                    start = next_start
        return counts
