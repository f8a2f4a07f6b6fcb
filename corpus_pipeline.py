"""From raw documents to shuffled training shards.

Removes toxic documents, near duplicates and benchmark-contaminated documents, in that order, then resamples to the
target source weights and shards the result. Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from gatecast.llm.decontamination import drop_contaminated
from gatecast.llm.mixing import mix_sources
from gatecast.llm.near_duplicates import drop_near_duplicates
from gatecast.llm.queries import SHARDS, SOURCE_WEIGHTS, train_toxicity_model
from gatecast.llm.sharding import assign_shards
from gatecast.llm.tables import read_corpus_table
from gatecast.session import build_session, resolve_output_folder
from gatecast.sources.files import escape_glob, list_committed_folders, replace_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5. Keeps all documents if there are no labels."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Documents with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a paraphrase of one. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, with up to three copies per document.

    Documents with no words are kept exactly once.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including copies, a unique (``shard``, ``slot``) pair, overwriting those columns if present."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sharded rows.

    Each stage is written to a subfolder of ``output_dir`` and read back by the next. Rerunning with the same folder
    resumes after the last completed stage, so new input needs a new folder; by default each run creates its own.
    Extra columns are passed through, and empty input produces empty output.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus")
    completed_stages = list_committed_folders(spark, folder)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name in completed_stages:
            docs = spark.read.parquet(escape_glob(f"{folder}/{name}"))
        else:
            docs = replace_parquet(stage(spark, docs, sf_dir), f"{folder}/{name}")
            completed_stages = []
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one subfolder for each stage")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data_dir, options.output_dir)
