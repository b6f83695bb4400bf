"""Flat-array representations of texts and words, processed in size-limited blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trackside.llm.arrays import GOLDEN_RATIO_64, mix64, chunk_ranges

BLOCK_BYTES = 512 << 10
# Words longer than this are hashed individually instead of using the vectorized path.
_SHORT_WORD_BYTES = 32


class TextBlock:
    """A contiguous block of non-null texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, first_row: int = 0) -> None:
        texts = texts.cast(pa.large_binary())
        self.texts = (
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        )
        self.rows = slice(first_row, first_row + len(texts))
        _, offsets, data = self.texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * self.texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.texts)

    def character_offset(self, text_idx: int, byte_offset: int) -> int:
        """Convert a byte offset in the block to a character offset within text ``text_idx``."""
        start = self.bounds[text_idx]
        low, high = np.searchsorted(self._continuation_bytes, [start, byte_offset])
        return int(byte_offset - start - (high - low))

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(~is_char_start(self.data))


def iter_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split texts into blocks of about ``size`` bytes. An oversized text gets its own block."""
    full_block = TextBlock(texts)
    for start, end in chunk_ranges(full_block.bounds, size):
        yield TextBlock(full_block.texts[start:end], start)


def map_text_blocks(
    texts: Column,
    func: Callable[[TextBlock], Mapping[str, Any]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF, returning one ``schema`` struct per text.

    ``func`` takes a block and returns a mapping from field names to per-text values.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def to_struct_array(columns: Mapping[str, Any]) -> pa.Array:
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    @arrow_udf(spark_type)
    def process_batch(batch: pa.Array) -> pa.Array:
        results = [
            to_struct_array(func(block)) for block in iter_blocks(batch, block_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return process_batch(texts)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values`` between consecutive bounds."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset from 0 through ``len(data)``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def in_ascii_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of bytes between the ASCII characters ``low`` and ``high``, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~in_ascii_range(data, "\t", "\r")


def ascii_lower(block: TextBlock) -> TextBlock:
    """Return a copy of the block with ASCII letters lowercased."""
    data = block.data + in_ascii_range(block.data, "A", "Z") * np.uint8(32)
    return TextBlock(binary_array(data, block.bounds), block.rows.start)


class Words:
    """A block tokenized into runs of bytes selected by ``word_mask`` (default: non-whitespace).

    Word ``j`` is ``block.data[starts[j]:ends[j]]``, and text ``i`` contains words
    ``bounds[i]:bounds[i + 1]``. ``cuts`` lists additional byte offsets at which to split words.
    """

    def __init__(
        self,
        block: TextBlock,
        word_mask: np.ndarray | None = None,
        cuts: np.ndarray | None = None,
    ) -> None:
        self.block = block
        self.inside = is_non_whitespace(block.data) if word_mask is None else word_mask
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[1:-1] = self.inside[1:] != self.inside[:-1]
        is_boundary[block.bounds] = True
        if cuts is not None:
            is_boundary[cuts] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(self.inside[boundaries[:-1]])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.bounds = np.searchsorted(self.starts, block.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.block)), self.counts)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def character_span(
        self, text_idx: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Convert the block's word range ``start_word:end_word`` to a character span in a text."""
        offset = self.block.character_offset
        return offset(text_idx, self.starts[start_word]), offset(
            text_idx, self.ends[end_word - 1]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        windows = uint64_windows(self.block.data)
        sizes = self.ends - self.starts

        def read_chunk(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return windows[starts] << (64 - 8 * np.minimum(bytes_left, 8)).view(
                np.uint64
            )

        hashes = mix64(
            read_chunk(self.starts, sizes) + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            bytes_left = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] + read_chunk(self.starts[pending] + offset, bytes_left)
            )
            pending = pending[bytes_left > 8]
        spans = zip(
            self.starts[pending].tolist(), self.ends[pending].tolist(), strict=True
        )
        digests = (
            xxhash.xxh3_64_intdigest(self.block.data[start:end]) for start, end in spans
        )
        hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
        return hashes


def normalized_words(block: TextBlock) -> Words:
    """Tokenize valid UTF-8 texts into lowercase words, excluding punctuation.

    Character offsets are preserved. Each kana and ideograph starts a new word, since those scripts
    do not use spaces.
    """
    lowered = TextBlock(
        pc.utf8_lower(block.texts.view(pa.large_string())), block.rows.start
    )
    data = lowered.data
    word_mask = (
        in_ascii_range(data, "a", "z") | in_ascii_range(data, "0", "9") | (data >= 0x80)
    )
    # Find the UTF-8 lead bytes of U+0080-00BF (Latin-1 symbols), U+2000-203F (general punctuation)
    # and U+3000-303F (CJK punctuation).
    latin1 = np.flatnonzero(data == 0xC2)
    leads = np.flatnonzero((data >= 0xE2) & (data <= 0xE9))
    punct = leads[(data[leads] <= 0xE3) & (data[leads + 1] == 0x80)]
    word_mask[np.concatenate([latin1, latin1 + 1, punct, punct + 1, punct + 2])] = False
    return Words(lowered, word_mask, cuts=leads[data[leads] >= 0xE3])
