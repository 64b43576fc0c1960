"""Corpus table helpers and column expressions shared by the operators."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(tokenizer_dir, name)


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def row_key(doc_id: Column, text_hash: Column) -> Column:
    """Build the join key that links a result to its source row.

    The text hash distinguishes rows with the same id. Struct fields are compared null-safely in joins,
    so rows with a null id also match their results, and are not all shuffled to one partition.
    """
    # Stored keys are read back with nullable fields. Joining them to any other type would add a shuffle later.
    return F.struct(doc_id, text_hash).cast("struct<doc_id long, text_hash long>")


def get_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``key`` (see `row_key`) and ``text``, replacing null text with an empty string."""
    return docs.select(
        row_key(F.col("doc_id"), F.xxhash64("text")).alias("key"),
        null_to_empty().alias("text"),
    )


def get_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each document's ``key`` and nest its columns in ``row`` to avoid collisions with temporary columns."""
    return docs.select(
        row_key(F.col("doc_id"), F.xxhash64("text")).alias("key"),
        F.struct("*").alias("row"),
    )
