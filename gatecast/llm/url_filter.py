"""Rule-based URL filtering that falls back to logistic regression on hashed character n-grams.

Features, scores and verdicts are SQL expressions, and Spark ML fits the weights, so no Python runs on executors.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.classes import sigmoid
from gatecast.functions.columns import array_literal
from gatecast.operators.joins import lookup_join, salted_join
from gatecast.session import checkpoint

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket and an intercept."""

    weights: list[float]
    intercept: float

    def margin(self, features: Column) -> Column:
        """Return the log odds of ``block``. Features are L2-normalised so that URL length does not bias the score."""
        weights = array_literal(self.weights, "double")
        total = F.aggregate(
            features, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return self.intercept + total / F.sqrt(F.greatest(F.size(features), F.lit(1)))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract ``host`` (ASCII-lowercased) and ``path`` after the first ``://``. Both are empty if it is missing."""
    host, path = (
        F.regexp_extract(
            F.coalesce(url.cast("string"), F.lit("")), _HOST_AND_PATH, group
        )
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def hash_ngrams(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct hash buckets of the character n-grams of host and path, including boundary markers."""

    def hash_field_ngrams(field: str, value: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), F.lower(value), F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."))
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(field), ngram), F.lit(n_buckets))
        )

    fields = {"host": host, "path": path}.items()
    return F.array_distinct(
        F.concat(
            *(
                hash_field_ngrams(name, value, n)
                for name, value in fields
                for n in _GRAM_LENGTHS
            )
        )
    )


def fit_url_model(
    labelled: DataFrame, n_buckets: int = 2**16, penalty: float = 1e-3
) -> UrlModel:
    """Fit a model on all of ``labelled`` (``url``, ``verdict``), minimising mean log loss plus an L2 ``penalty``.

    Rows with neither host nor path, or with a verdict other than ``allow`` or ``block``, are ignored. Duplicates
    are kept. If either class is missing, all URLs get the same score, which is 0.5 when there are no examples.
    """
    parsed = labelled.filter(F.col("verdict").isin(*VERDICTS)).select(
        *extract_host_and_path(F.col("url")), "verdict"
    )
    ngrams = (
        hash_ngrams(F.col("host"), F.col("path"), n_buckets)
        .cast("array<string>")
        .alias("grams")
    )
    examples = checkpoint(
        parsed.select(
            ngrams, (F.col("verdict") == "block").cast("double").alias("label")
        )
    )
    examples = examples.filter(F.size("grams") > 0)
    n_allowed, n_blocked = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    weights = [0.0] * n_buckets
    if not n_allowed or not n_blocked:
        return UrlModel(weights, math.log((n_blocked + 1) / (n_allowed + 1)))

    stages = [
        CountVectorizer(inputCol="grams", outputCol="present", vocabSize=n_buckets),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(regParam=penalty, standardization=False, tol=1e-8),
    ]
    vectorizer, _, regression = Pipeline(stages=stages).fit(examples).stages
    for bucket, weight in zip(
        vectorizer.vocabulary, regression.coefficients.toArray().tolist()
    ):
        weights[int(bucket)] = weight
    return UrlModel(weights, regression.intercept)


def classify_urls(pages: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Classify each page's ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` has ``host``, ``path`` and ``verdict``, and may be of any size. A rule matches its host and all
    subdomains when its path is a prefix of the page's path. The longest rule takes precedence, then the longer
    host, then ``block``. If no rule matches, the page is blocked when ``score``, the model's probability of
    ``block``, exceeds 0.5.

    A URL that is null or has no ``://`` gets an empty host and path and is scored by the intercept alone. A rule
    with a null path matches all paths; rules without a host or a valid verdict are ignored. If ``pages`` is empty,
    so is the result.
    """
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = rules.filter((F.length("host") > 0) & F.col("verdict").isin(*VERDICTS))
    rules = rules.select(
        host.alias("domain"), F.coalesce("path", F.lit("")).alias("prefix"), "verdict"
    )
    max_domain_depth = (
        rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    parsed = pages.select(
        "page_id", F.struct(*extract_host_and_path(F.col("url"))).alias("place")
    )
    host_suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("place.host", ".", -n)
                for n in range(1, max_domain_depth + 1)
            )
        )
    )
    candidates = lookup_join(
        parsed.select("place", F.explode(host_suffixes).alias("domain")),
        rules,
        "domain",
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    best_matches = (
        candidates.filter(F.startswith("place.path", "prefix"))
        .groupBy("place")
        .agg(F.max(priority).alias("winner"))
    )

    features = hash_ngrams(F.col("place.host"), F.col("place.path"), len(model.weights))
    scored = salted_join(parsed, best_matches, "place", how="left").withColumn(
        "features", features
    )
    scored = scored.withColumn("score", sigmoid(model.margin(F.col("features"))))
    verdict = F.coalesce(
        "winner.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")
    )
    return scored.select(
        "page_id",
        "place.host",
        "place.path",
        "winner.rule",
        verdict.alias("verdict"),
        "score",
    )
