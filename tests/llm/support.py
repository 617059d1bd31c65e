"""Helpers for building synthetic test corpora and reading the sample corpus."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tallyloom.llm import sql

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """bucket copies digest document documents draw family found key kept level n_words place
postings row score size spans stratum target weight words""".split()

_SYLLABLES = [
    "ba",
    "del",
    "fi",
    "gon",
    "ku",
    "lam",
    "mo",
    "nir",
    "pe",
    "ros",
    "su",
    "tav",
]
_WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)]
_FREQUENCIES = [1 / (rank + 8) for rank in range(len(_WORDS))]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate synthetic sentences, a few per line, deterministically from the seed."""
    rng = random.Random(seed)
    words = rng.choices(_WORDS, _FREQUENCIES, k=n_words)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


LONG_TEXT = generate_text(-1, 60_000)

# Nulls in every column; empty, blank and long texts; a duplicate row; and an ID with two texts.
EDGE_CASE_ROWS = [
    (901, None, "en", "web"),
    (902, "", "en", "web"),
    (903, " \t\n ", "en", "web"),
    (904, generate_text(904), None, None),
    (905, LONG_TEXT, "en", "web"),
    (906, generate_text(906), "en", "web"),
    (906, generate_text(906), "en", "web"),
    (907, "A " + generate_text(907), "en", "web"),
    (907, "B " + generate_text(908), "en", "web"),
    (None, generate_text(909), "en", "web"),
    (None, None, None, None),
]


def create_corpus(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Build a documents DataFrame with extra columns from full rows or texts (doc_id = index)."""
    full_rows = (
        r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)
    )
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )
    documents_df = (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumn("n_chars", length("text"))
    )
    return documents_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def read_column_by_key(data_dir: str, table_name: str, column: str) -> dict:
    """Read a column of a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def run_reference_sql(data_dir: str, query_name: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL file on the documents table in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = connection.execute(sql.statement(query_name))
        return [column[0] for column in result.description], result.fetchall()
