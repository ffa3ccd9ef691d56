"""Small synthetic corpora and helpers for testing the text operators."""

import random
import re

import duckdb
import pyarrow.parquet as pq

from tests.support import get_physical_plan

# Null, empty and blank text, non-ASCII scripts, Unicode whitespace, and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉCOLE école 東京 😀",
    "a b c\x1cd",
    "x\x00y\r\nz",
]


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` tuples, or from texts numbered from zero."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_words(seed, length, vocabulary=5000):
    """Generate a list of random words that contain only letters."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdefghié")
    return [
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(length)
    ]


def random_sentence(seed, length, vocabulary=5000):
    return " ".join(random_words(seed, length, vocabulary))


def uses_python_udf(df):
    return bool(re.search("EvalPython|InArrow|InPandas", get_physical_plan(df)))


def run_reference_sql(corpus_dir, query):
    """Run a DuckDB query against the documents in a corpus directory."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{corpus_dir}/documents.parquet")
        )
        return connection.sql(query).to_arrow_table()
