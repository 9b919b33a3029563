"""Small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int64()}
    | dict.fromkeys(["text", "lang", "source"], pa.string())
    | {"n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Ünï cödé 😀 İstanbul ΟΔΟΣ é ́x \x00 \x1c\x85  end\n\nend\n\nend",
    "#*$%&|<> it's 3.14 <|endoftext|> <|ENDOFTEXT|>",
]
# Column names that operators use internally. Adding them to the input must not affect results.
CONFLICTING_COLUMNS = (
    "digest document size count score kept spans pieces rest position positions order block queue"
    " ids fingerprint component_id stratum toxic quality vector space point _doc_id"
    " shard slot weight copy copies tier term item value rank hash leaf tree container note"
).split()


def generate_text(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of ``DOCUMENTS_SCHEMA`` rows, null-padded, plus ``CONFLICTING_COLUMNS``."""
    padded = [(*row, None, None)[:4] for row in rows]
    return add_conflicting_columns(
        spark.createDataFrame(padded, DOCUMENTS_SCHEMA).coalesce(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def spark_xxhash64(*values: int | str | None) -> int:
    """Compute Spark's ``xxhash64`` for longs and strings."""
    state = 42
    for value in values:
        if isinstance(value, int):
            state = xxh64_intdigest(value.to_bytes(8, "little", signed=True), state)
        elif value is not None:
            state = xxh64_intdigest(value.encode(), state)
    return state - (state >> 63 << 64)


def connected_components(
    n_nodes: int, edges: Iterable[Sequence[int]]
) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def write_corpus(directory: Path, **tables: Sequence[Sequence]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            directory / f"{name}.parquet",
        )
    return str(directory)
