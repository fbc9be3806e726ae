"""Synthetic test texts and helpers for adding edge cases to tables."""

import os
import random
import re
import string

import duckdb
from hypothesis import settings
from pyspark.sql.functions import lit

from starcast.llm.tables import SCHEMAS
from tests.helpers import assert_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two\twords \r\n",
    "ÉCOLE école Straße İ\N{NO-BREAK SPACE}x\x1cy\x00z",
    "山川異域，風月同天。😀🧿 \N{LOWER ONE EIGHTH BLOCK}\N{REPLACEMENT CHARACTER}",
    "it's <|endoftext|>  they'll <s></s> 1234 ''d \\",
]

fast_hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def generate_words(seed, count):
    """Generate ``count`` random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_text(seed, count):
    """Generate one line of ``count`` random words."""
    return " ".join(generate_words(seed, count))


def lower_ascii(text):
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    """Split text on ASCII whitespace and lowercase its ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def make_rows_with_bad_ids(texts):
    """Numbered rows, plus a row without an id, a repeated row and a lesser text for the last id."""
    rows = list(enumerate(texts))
    return [*rows, (None, "a row without an id"), rows[-1], (rows[-1][0], "")]


def with_conflicting_columns(df, *col_names):
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(
        {name: lit("junk") for name in (*col_names, "count", "node", "_")}
    )


def assert_matches_corpus_sql(df, query, folder):
    """Assert that ``df`` matches a DuckDB query on the corpus tables, ignoring extra columns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{os.path.join(folder, name)}.parquet'"
            )
        expected = connection.sql(query).to_arrow_table()
    assert_rows(df.select(expected.column_names), expected.to_pylist())
