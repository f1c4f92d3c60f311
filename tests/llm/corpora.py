"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyfold.llm.corpus import load_reference_sql
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "anchors count digest document key label position row score size tree turn".split()
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random, space-separated words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (None, None),
    (None, "a text without an id"),
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, generate_text(random.Random(0), 120_000)),
    (9004, "a row that was sent twice"),
    (9004, "a row that was sent twice"),
    (9005, "z" * 50_000),
    (9006, "ÉCOLE İ K 𐌰𐌶 no break \x00 日本語"),
    (-(2**63), "?!"),
]


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, full_rows).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize ``text`` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER_ASCII))


def run_reference_sql(corpus_dir: str, query_name: str) -> pa.Table:
    """Run the reference SQL file ``query_name`` in DuckDB on the corpus in ``corpus_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_reference_sql(query_name)).to_arrow_table()
