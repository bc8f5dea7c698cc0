"""Shared data and helpers for the corpus tests. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from mirrorhouse.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "12 345 !?",
    "Ünï çödé é 中文 😀 İ",
    "nul\0byte \x1c\x85    　x",
    "<|endoftext|> it's  we'll\r\n\r\n  end ",
    "a",
]

# Output and intermediate column names used by the operators, which could collide with a caller's own columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "fields",
    "plan",
    "score",
    "grade",
    "ids",
    "node",
    "group",
    "words",
    "host",
    "rate",
    "copies",
]


def documents(spark, texts):
    """Build a documents DataFrame with ``doc_id`` numbered from 0, plus the ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        create_local_dataframe(
            spark, list(enumerate(texts)), "doc_id bigint, text string"
        )
    )


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def random_words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(statement).fetchall()
