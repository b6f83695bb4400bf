"""Test chunk cache eviction with enough synthetic words to exceed its capacity."""

from __future__ import annotations

import pyarrow as pa

from trackside.llm.blocks import TextBlock
from trackside.llm.tokenizing import ChunkCache, load_tokenizer


def test_full_cache_retains_hot_chunks_and_evicts_cold_chunks():
    cache = ChunkCache(load_tokenizer())
    cache_misses = []

    def make_large_value(chunk):
        return chunk.encode().ljust(4 << 20)

    def compute(chunks):
        cache_misses.extend(chunks)
        return map(make_large_value, chunks)

    def check_lookup(word):
        result = cache.values(cache.chunks(TextBlock(pa.array([word]))), compute)
        assert result.data.tobytes() == make_large_value(word)

    for length in range(1, 71):
        check_lookup("x" * length)
        check_lookup("common")
    check_lookup("x")
    assert (cache_misses.count("common"), cache_misses.count("x")) == (1, 2)
