"""Corpus table helpers. Each table is a Parquet file or directory named ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.sources.files import escape_glob

_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that document operators expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_key() -> Column:
    """Build a null-safe join key from the id and text hash. Unlike plain columns, structs match on null fields."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text")
    ).alias("row_key")


def is_held_out() -> Column:
    """Flag the 20% of ``doc_id`` values that are held out from all model training for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0, F.lit(True)
    )
