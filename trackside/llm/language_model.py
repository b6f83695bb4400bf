"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman).

Spark counts the words, then the highest-order n-grams, and derives each lower order from the one
above, without pruning. Each reduce task writes its hash range as sorted arrays, so the model is
never collected on one machine. Scoring memory-maps those files and needs no shuffle.

Texts are tokenized into ASCII-lowercased words followed by one end token. Start tokens pad the
context of the first words. Words and n-grams are identified by their hashes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trackside.llm.arrays import GOLDEN_RATIO_64, HashGroups, mix64, segment_sums
from trackside.llm.blocks import (
    TextBlock,
    Words,
    ascii_lower,
    iter_blocks,
    map_text_blocks,
)
from trackside.llm.corpus import with_struct_fields, text_bytes
from trackside.llm.hash_arrays import HashArrayStore
from trackside.llm.parcels import (
    TEXT_BYTES_PER_BUCKET,
    CompressedRecordCodec,
    RecordCodec,
    assign_buckets,
)
from trackside.llm.shipping import shared
from trackside.llm.workspace import Workspace, compute_scalar
from trackside.scratch import scratch_folder
from trackside.session import shuffle_partitions
from trackside.sources.files import Folder

_BLOCK_BYTES = 4 << 20
_END_HASH = 0
# Token id 0 is reserved for unknown words. Vocabulary ids come after the start token.
_START_ID = 1
# Statistics stored per lower-order n-gram. "count" is the number of distinct preceding tokens. The
# rest describe it as a context: its continuations' total count, and how many have count 1, 2 and 3+.
_STATISTICS = ("count", "total", "once", "twice", "more")
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """Storage location and metadata of a trained model."""

    folder: str
    buckets: int
    tag: str
    train_tokens: int
    vocabulary: int
    # Per-order discounts for counts of 1, 2 and 3+.
    discounts: list[list[float]]
    # The "total", "once", "twice" and "more" statistics of the empty context.
    root: list[int]

    @staticmethod
    def load(spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model that ``train_model`` saved in ``folder``."""
        model_dir = Folder(spark, folder)
        model = LanguageModel(
            model_dir.qualified(), **json.loads(model_dir.read_text(_METADATA_FILE))
        )
        store = HashArrayStore(model.folder, model.buckets, model.tag)
        store.distribute(spark, ["words", *_ngram_tables(len(model.discounts))])
        return model


def train_model(
    docs: DataFrame, order: int, folder: str | None = None
) -> LanguageModel:
    """Train an n-gram model and save it in ``folder``, which must be new and on shared storage.

    All rows are counted, including duplicates. A null text is treated as empty and adds one end
    token. If the input has no rows, every token is unknown and has probability 1.
    """
    if order < 1:
        raise ValueError("order must be 1 or more")
    spark = docs.sparkSession
    model_dir = Folder(spark, folder or scratch_folder(spark, "model"))
    if model_dir.glob("*"):
        raise FileExistsError(f"{model_dir.path} is not empty")
    texts = docs.select(text_bytes().alias("text"))
    total_bytes = compute_scalar(texts, F.sum(F.length("text")))
    num_buckets = max(shuffle_partitions(spark), total_bytes // TEXT_BYTES_PER_BUCKET)
    store = HashArrayStore(model_dir.qualified(), num_buckets, uuid.uuid4().hex)
    for table in ["words", *_ngram_tables(order)]:
        Folder(spark, store.path(table)).create()

    with Workspace(spark) as workspace:
        bucket_stats = workspace.save(_count_words(texts, store))
        totals = bucket_stats.agg(
            F.sum("tokens"), F.sum("words"), F.max("last_id")
        ).first()
        num_tokens, vocab_size, max_id = (total or 0 for total in totals)
        store.distribute(spark, ["words"])
        for job in _count_ngrams(
            texts, store, order, "u4" if max_id < 1 << 32 else "u8"
        ):
            workspace.save(job)
    store.distribute(spark, _ngram_tables(order))
    count_stats = _counts_of_counts(spark, store, order)
    total, n1, n2, *_, num_distinct = count_stats[0]
    discounts = [_discounts(*stats[1:5]) for stats in count_stats]
    root = [total, n1, n2, num_distinct - n1 - n2]
    model = LanguageModel(
        store.folder, num_buckets, store.tag, num_tokens, vocab_size, discounts, root
    )
    metadata = {
        name: value for name, value in asdict(model).items() if name != "folder"
    }
    model_dir.write_text(_METADATA_FILE, json.dumps(metadata))
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the text's log10 probability under the model, and per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the score under
    a unigram model with add-one smoothing. All unknown words are treated as the same word.

    Each row is scored independently and in full, so null ids, duplicate ids and duplicate rows are
    preserved. A null text is treated as empty and has only the end token. Existing columns are kept
    unless an output column has the same name.
    """
    scorer = shared(docs.sparkSession, _Scorer(model))
    schema = "n_tokens long, n_known long, base_score double, score double"
    scores = map_text_blocks(
        text_bytes(), lambda block: scorer.value.score(block), schema, _BLOCK_BYTES
    )
    perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
    return with_struct_fields(docs, scores).withColumn("perplexity", perplexity)


def _ngram_tables(order: int) -> list[str]:
    return [f"order{length}" for length in range(1, order + 1)]


def _tokenize(block: TextBlock) -> tuple[HashGroups, np.ndarray]:
    """Return the block's token hashes and the token offsets that delimit each text."""
    words = Words(ascii_lower(block))
    hashes = np.insert(words.hashes(), words.bounds[1:], _END_HASH)
    return HashGroups(hashes), words.bounds + np.arange(len(words.bounds))


def _pad_with_start_tokens(
    ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids with start tokens before each text, and the original tokens' new positions."""
    padded = np.insert(ids, np.repeat(bounds[:-1], order - 1), _START_ID)
    return padded, np.flatnonzero(padded != _START_ID)


def _group_ngrams(ids: Sequence[np.ndarray]) -> HashGroups:
    """Group n-grams by hash, given one array of token ids per n-gram position."""
    keys = GOLDEN_RATIO_64
    for column in ids:
        keys = mix64(keys + column.astype(np.uint64))
    return HashGroups(keys)


def _group_by_bucket(packed_df: DataFrame) -> GroupedData:
    """Group packed records by bucket. Assigning buckets round-robin causes less skew than hashing."""
    num_partitions = shuffle_partitions(packed_df.sparkSession)
    bucketed_df = packed_df.withColumn("bucket", col("bucket").cast("int"))
    return bucketed_df.repartitionById(num_partitions, "bucket").groupBy("bucket")


def _count_words(texts: DataFrame, store: HashArrayStore) -> DataFrame:
    """Build the job that writes each word's count and id and returns per-bucket size statistics."""
    codec = RecordCodec(key="u8", count="u4")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch["text"], _BLOCK_BYTES):
                tokens, _ = _tokenize(block)
                buckets = assign_buckets(tokens.keys, store.buckets)
                yield from codec.pack(buckets, tokens.keys, tokens.sizes).to_batches()

    def reduce_bucket(table: pa.Table) -> pa.Table:
        bucket, (keys, counts) = table["bucket"][0].as_py(), codec.unpack(table)
        words = HashGroups(keys)
        totals = words.sums(counts)
        # Frequent words get small ids, which compress well.
        ranks = np.argsort(np.argsort(-totals, kind="stable"))
        ids = ranks * store.buckets + bucket + _START_ID + 1
        store.write("words", bucket, words.keys, {"count": totals, "id": ids})
        return pa.table(
            {"tokens": [totals.sum()], "words": [len(ids)], "last_id": [ids.max()]}
        )

    packed_df = texts.mapInArrow(count_partition, codec.schema)
    return _group_by_bucket(packed_df).applyInArrow(
        reduce_bucket, "tokens long, words long, last_id long"
    )


class _NgramOrder:
    """Aggregates and serializes the n-gram records (token ids and statistics) of one order."""

    def __init__(self, length: int, statistics: Sequence[str], id_type: str) -> None:
        self.length, self.statistics = length, statistics
        id_fields = {f"token{position}": id_type for position in range(length)}
        count_fields = {name: "i8" if name == "total" else "u4" for name in statistics}
        self.parcels = CompressedRecordCodec(**id_fields, **count_fields)

    def summed(
        self, columns: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Sum statistics by n-gram, returning the sorted distinct hashes and one record for each."""
        ngrams = _group_ngrams(columns[: self.length])
        ids = [column[ngrams.firsts] for column in columns[: self.length]]
        return ngrams.keys, ids + [
            ngrams.sums(column) for column in columns[self.length :]
        ]

    def packed(self, columns: Sequence[np.ndarray], num_buckets: int) -> pa.Table:
        """Aggregate the records with ``summed`` and pack them by bucket for the shuffle."""
        keys, columns = self.summed(columns)
        return self.parcels.pack(assign_buckets(keys, num_buckets), *columns)


def _count_ngrams(
    texts: DataFrame, store: HashArrayStore, order: int, id_type: str
) -> Iterator[DataFrame]:
    """Yield the jobs that write the n-gram tables: first all lower orders, then the highest.

    Both jobs start by counting the highest-order n-grams. This costs a second pass over the texts,
    but that table, the largest, is never on disk at the same time as the lower orders' shuffle files.
    """
    highest_order = _NgramOrder(order, _STATISTICS[:1], id_type)
    lower_orders = [
        _NgramOrder(length, _STATISTICS, id_type) for length in range(order - 1, 0, -1)
    ]
    broadcast_store = shared(texts.sparkSession, store)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch["text"], _BLOCK_BYTES):
                tokens, bounds = _tokenize(block)
                ids = broadcast_store.value.lookup("words", tokens, ["id"])[0].astype(
                    id_type
                )
                padded, positions = _pad_with_start_tokens(
                    tokens.spread(ids), bounds, order
                )
                columns = [padded[positions - lag] for lag in reversed(range(order))]
                ones = np.ones(len(positions), np.uint8)
                yield from highest_order.packed(
                    [*columns, ones], store.buckets
                ).to_batches()

    def reduce_order(
        packed_df: DataFrame, current: _NgramOrder, lower: _NgramOrder | None
    ) -> DataFrame:
        def reduce_bucket(table: pa.Table) -> pa.Table:
            keys, columns = current.summed(current.parcels.unpack(table))
            statistics = dict(
                zip(current.statistics, columns[current.length :], strict=True)
            )
            if current.length < order or not lower:
                store.write(
                    f"order{current.length}",
                    table["bucket"][0].as_py(),
                    keys,
                    statistics,
                )
            if not lower:
                return table.select(["bucket"])[:1]
            return lower.packed(
                _lower_order_records(columns[: current.length], statistics),
                store.buckets,
            )

        schema = lower.parcels.schema if lower else "bucket int"
        return _group_by_bucket(packed_df).applyInArrow(reduce_bucket, schema)

    highest_order_df = packed_df = texts.mapInArrow(
        count_partition, highest_order.parcels.schema
    )
    if lower_orders:
        for current, lower in zip(
            [highest_order, *lower_orders], [*lower_orders, None], strict=True
        ):
            packed_df = reduce_order(packed_df, current, lower)
        yield packed_df
    yield reduce_order(highest_order_df, highest_order, None)


def _lower_order_records(
    ids: Sequence[np.ndarray], statistics: dict[str, np.ndarray]
) -> list[np.ndarray]:
    """Derive two lower-order records per observed n-gram: one for its suffix, one for its context."""
    observed = np.flatnonzero(statistics["count"])
    counts = statistics["count"][observed]
    zeros = np.zeros(len(observed), bool)
    suffixes = [
        *[column[observed] for column in ids[1:]],
        ~zeros,
        zeros,
        zeros,
        zeros,
        zeros,
    ]
    context_stats = counts, counts == 1, counts == 2, counts > 2
    contexts = [*[column[observed] for column in ids[:-1]], zeros, *context_stats]
    return [np.concatenate(pair) for pair in zip(suffixes, contexts, strict=True)]


def _counts_of_counts(
    spark: SparkSession, store: HashArrayStore, order: int
) -> list[list[int]]:
    """Return each order's total count and its number of n-grams with count 1, 2, 3, 4 and > 0."""
    names = ["total", "n1", "n2", "n3", "n4", "kinds"]

    def summarize_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((order, len(names)), np.int64)
        for bucket in (
            bucket for batch in batches for bucket in batch["id"].to_pylist()
        ):
            for length, row in enumerate(sums, 1):
                if arrays := store.columns(f"order{length}", bucket):
                    counts, frequencies = np.int64([arrays["count"], arrays["uses"]])
                    counts_of_counts = [
                        frequencies[counts == count].sum() for count in range(1, 5)
                    ]
                    row += [
                        counts @ frequencies,
                        *counts_of_counts,
                        frequencies[counts > 0].sum(),
                    ]
        yield pa.record_batch([np.arange(order), *sums.T], names=["place", *names])

    schema = ", ".join(f"{name} long" for name in ["place", *names])
    sums = (
        spark.range(store.buckets)
        .mapInArrow(summarize_buckets, schema)
        .groupBy("place")
        .sum(*names)
    )
    return [list(row[1:]) for row in sorted(sums.collect())]


def _discounts(*frequencies: int) -> list[float]:
    """Estimate discounts from the counts of counts n1 to n4, using defaults if data is too sparse."""
    if not all(frequencies):
        return _FALLBACK_DISCOUNTS
    ratio = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    discounts = [
        k - (k + 1) * ratio * frequencies[k] / frequencies[k - 1] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


class _Scorer:
    """Scores texts with a model. When broadcast, it keeps the files memory-mapped across tasks."""

    def __init__(self, model: LanguageModel) -> None:
        self._arrays = HashArrayStore(model.folder, model.buckets, model.tag)
        self._discounts = np.array([[0, *discounts] for discounts in model.discounts])
        self._root = np.array(model.root)[:, None]
        self._outcomes = model.vocabulary + 1
        self._train_tokens = model.train_tokens

    def score(self, block: TextBlock) -> dict[str, np.ndarray]:
        """Compute each text's token counts and scores for ``score_documents``."""
        tokens, bounds = _tokenize(block)
        counts, ids = self._arrays.lookup("words", tokens, ["count", "id"])
        unigram_log_probs = np.log10(
            (counts + 1) / (self._train_tokens + self._outcomes)
        )
        probabilities = self._probabilities(tokens.spread(ids), bounds)
        return {
            "n_tokens": np.diff(bounds),
            "n_known": segment_sums(tokens.spread(counts > 0), bounds),
            "base_score": np.add.reduceat(
                tokens.spread(unigram_log_probs), bounds[:-1]
            ),
            "score": np.add.reduceat(np.log10(probabilities), bounds[:-1]),
        }

    def _probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute token probabilities by interpolating each order with the one below it.

        Interpolation uses discounted counts and starts from the uniform distribution.
        """
        order = len(self._discounts)
        padded, positions = _pad_with_start_tokens(ids, bounds, order)
        probability = 1 / self._outcomes
        scale, backoff = self._weights(self._root, 1)
        for length in range(1, order + 1):
            ngrams = _group_ngrams(
                [padded[i : len(padded) - length + 1 + i] for i in range(length)]
            )
            names = _STATISTICS if length < order else _STATISTICS[:1]
            counts, *context_stats = self._arrays.lookup(
                f"order{length}", ngrams, names
            )
            discounted = counts - self._discounts[length - 1][np.minimum(counts, 3)]
            probability = (
                ngrams.spread(discounted)[positions - length + 1] * scale
                + backoff * probability
            )
            if context_stats:
                weights = self._weights(context_stats, length + 1)
                scale, backoff = (
                    ngrams.spread(weight)[positions - length] for weight in weights
                )
        return probability

    def _weights(
        self, context_stats: Sequence[np.ndarray], length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count normalization factor and backoff weight for each context."""
        total, *counts_of_counts = context_stats
        scale = 1 / np.maximum(total, 1)
        discount_mass = sum(
            map(np.multiply, counts_of_counts, self._discounts[length - 1][1:])
        )
        return scale, np.where(total > 0, discount_mass * scale, 1)
