"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationload.functions.literals import constant_table
from stationload.llm.corpus import Corpus

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul K 🙂 no\u00a0break \x1c\x85 end",
    "nul\x00inside, and... punctuation!?",
    "x" * 200_000,
]
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "size",
    "score",
    "_score",
    "key",
    "_key",
    "_text_key",
    "fingerprint",
    "count",
    "row",
    "words",
    "_salt",
    "_bucket",
    "_group",
    "_piece",
    "_order",
    "target",
    "position",
    "positions",
    "label",
    "column_0",
    "a.b",
    "with space",
)


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    padded = [(*row, None)[:3] for row in rows]
    return constant_table(spark, padded, "doc_id bigint, text string, source string")


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with edge-case texts, a duplicate row, an ID with two texts, and two null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(first_id + 50, generate_text(-1, 40))] * 2,
        (first_id + 51, generate_text(1002, 40)),
        (first_id + 51, generate_text(1003, 40)),
        (None, generate_text(1004, 40)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first to match `collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_corpus(corpus_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty; short rows are null-padded."""
    arrow_types = {
        "bigint": pa.int64(),
        "string": pa.string(),
        "array<float>": pa.list_(pa.float32()),
    }
    for name, columns in Corpus.columns.items():
        schema = pa.schema(
            {column: arrow_types[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
