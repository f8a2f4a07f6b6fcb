"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.functions.columns import explode_rows
from gatecast.llm.decontamination import find_leaks
from gatecast.llm.language_id import fit_language_model
from gatecast.llm.mixing import plan_mix, repeating_weights
from gatecast.llm.near_duplicates import group_near_duplicates
from gatecast.llm.personal_data import KINDS, find_personal_data
from gatecast.llm.sharding import assign_shards
from gatecast.llm.shingles import Similarity
from gatecast.llm.tables import is_held_out, read_corpus_table
from gatecast.llm.token_counts import count_tokens
from gatecast.llm.top_k_search import quantise, search_top_k
from gatecast.llm.toxicity import ToxicityModel, fit_toxicity_model
from gatecast.llm.url_filter import fit_url_model, classify_urls

CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = repeating_weights(5, 2, 1)
SHARDS = 16
# Host, path prefix and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of every twentieth embedding, after quantising to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), scale=64).alias("vector")
    )
    return search_top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of each document, and flag documents that exceed the context window."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the evidence for each document's strongest leak."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    top_leak = F.get("leaks", 0)
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        *(
            top_leak[name].alias(name)
            for name in ("item_id", "cosine", "lcs_share", "answer_found")
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% Jaccard threshold on word bigrams."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), Similarity(shingle_words=2)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of rule-matched personal data per document, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule & span.kind.isin(*KINDS))
    return find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).documents.select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, excluding held-out documents."""
    return fit_toxicity_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest examples as ``id:label:cosine``."""

    def format_example(example: Column) -> Column:
        return F.format_string(
            "%d:%d:%.3f", example.example_id, example.toxic.cast("int"), example.cosine
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(F.transform("evidence", format_example), ",").alias("evidence"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of the same size as the corpus."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size (including one separator byte) and checksum.

    ``law`` names the balancing strategy: equal row counts per shard. Changing the shard count reassigns all rows,
    so ``grown_shard`` is always null.
    """
    content = F.col("text").cast("string").cast("binary")
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(content), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(content, F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(entries, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to a model trained on ``labelled_urls``."""
    rules = spark.range(1, numPartitions=1).select(
        explode_rows(
            *(
                {"host": host, "path": path, "verdict": verdict}
                for host, path, verdict in URL_RULES
            )
        )
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules, fit_url_model(labelled_urls)
    )
