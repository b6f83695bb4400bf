"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu né pö qua ri so tu vi wa xe yo zu ßa ñe".split()
)
# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "bucket component_id count data digest end fingerprint first home ids kept kept_text key "
    "length n_bytes n_tokens n_words offset piece row score segment shard size slot spans start "
    "string unit"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from a synthetic vocabulary large enough to avoid accidental repeated passages."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = random_text(rng, 1)
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return " ".join(words)


def edge_case_rows(seed: int = 0) -> list[Doc]:
    """Return edge cases: null and duplicate ids, duplicate rows, and null, blank, periodic or long texts."""
    rng = random.Random(seed)
    duplicate_text = random_text(rng, 90)
    shared_passage = random_text(rng, 80)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, f"{random_text(rng, 30)} {shared_passage}"),
        (None, random_text(rng, 25)),
        (1004, duplicate_text),
        (1004, duplicate_text),
        (1005, f"{shared_passage}\n{random_text(rng, 40)}"),
        (1005, random_text(rng, 12)),
        (
            -7,
            "Ünï\u00a0cödé 😀 e\u0301 İ 日本語。テスト \x00   x\x1cy <|endoftext|> it's",
        ),
        (2**62, "one"),
        (1006, "la " * 700),
        (1007, "z" * 5000),
        (1008, random_text(rng, 30_000)),
    ]


def make_docs_df(
    spark: SparkSession, rows: Sequence[Doc], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a three-partition DataFrame, by default with extra columns that collide with operator columns."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(3)
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "a.b c"] if add_conflicting_columns else [], lit("own")
    )
    return docs.withColumns(extra_columns)


def read_docs(
    data_dir: str, table: str = "documents", id_column: str = "doc_id"
) -> list[Doc]:
    """Read (id, text) pairs from a Parquet table."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return list(zip(columns[id_column], columns["text"], strict=True))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").encode().lower().decode()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
