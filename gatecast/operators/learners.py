"""Random forest and logistic regression learners, and their fitted models."""

from __future__ import annotations

import math
import threading
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.formula import Formula
from gatecast.functions.classes import predicted_class
from gatecast.operators.bounded import fits_broadcast
from gatecast.operators.encoding import (
    SCORED,
    Encoding,
    NoUsableRowsError,
    TrainingProfile,
    nominal_metadata,
)
from gatecast.operators.linear_scoring import build_weights_table
from gatecast.operators.tally import (
    COPIES_COLUMN,
    repartition_for_training,
    rebalance_frequency_table,
    build_frequency_table,
    build_usable_frequency_table,
)
from gatecast.session import checkpoint

_MAX_FLIGHTS_PER_TASK = 1_000_000
# At this many flights per core, one forest saturates the cluster, and concurrent fits would only evict its cached data.
_BUSY_FLIGHTS_PER_CORE = 100_000
_large_forest_lock = threading.Lock()


@dataclass(frozen=True)
class Model:
    """A fitted classifier bundled with its feature encoding, so that it can score raw rows.

    It is saved as a standard ``PipelineModel``, which any Spark application can load without this library.
    """

    encoding: Encoding
    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        pipeline = PipelineModel.read().session(spark).load(path)
        *stages, classifier = pipeline.stages
        return cls(Encoding.from_stages(classifier.getLabelCol(), stages), pipeline)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding, the classifier and its parameters, overwriting any existing model at ``path``."""
        self.pipeline.write().session(spark).overwrite().save(path)

    @property
    def classifier(self) -> Transformer:
        """The underlying MLlib model, which exposes its parameters and, for a forest, ``toDebugString``."""
        return self.pipeline.stages[-1]

    def score(self, frame: DataFrame, with_raw_score: bool = False) -> DataFrame:
        """Set ``status``, the ``probability`` of label 1, and the ``prediction`` (1.0 above 0.5, otherwise 0.0).

        Rows with a null term or an unseen category are kept, with null ``probability`` and ``prediction``.
        The optional ``raw_score`` is a forest's summed leaf positive rates, or a logistic model's log odds.
        """
        vector_cols = {"probability": "probability"} | (
            {"raw_score": "rawPrediction"} if with_raw_score else {}
        )
        frame = frame.drop("status", "prediction", *vector_cols)
        is_scored = F.col("status") == SCORED

        def get_positive_score(col: str) -> Column:
            # A model trained only on label 0 may have no entry for label 1.
            return F.when(
                is_scored, F.coalesce(F.get(vector_to_array(F.col(col)), 1), F.lit(0.0))
            )

        scored_df = self.pipeline.transform(frame).select(
            *frame.columns,
            "status",
            *(get_positive_score(col).alias(name) for name, col in vector_cols.items()),
        )
        return scored_df.withColumn(
            "prediction", F.when(is_scored, predicted_class("probability"))
        )

    def score_like(self, frame: DataFrame, freq_df: DataFrame) -> DataFrame:
        """Score ``frame``, whose feature combinations must all occur in ``freq_df``.

        If ``freq_df`` is small enough to broadcast, score each distinct combination once and join the results back.
        """
        terms = list(self.encoding.formula.terms)
        if not fits_broadcast(freq_df):
            return self.score(frame)
        return frame.join(
            F.broadcast(self.score(freq_df.select(*terms).distinct())), terms
        )

    def named_weights(self, spark: SparkSession) -> DataFrame:
        """Return a logistic model's ``feature``, ``category`` and ``weight``, in log odds per unscaled unit."""
        weights = zip(self.encoding.slots, self.classifier.coefficients.toArray())
        return build_weights_table(spark, self.classifier.intercept, weights)

    def serving_weights(self, spark: SparkSession) -> DataFrame:
        """Return equivalent named weights for every known category, with the most frequent as the zero baseline.

        A stored model gives unseen categories a weight of 0. With the original weights, a new airline would
        therefore be scored like the rarest one, which has the least training data.
        """
        intercept = self.classifier.intercept
        weights = dict.fromkeys(self.encoding.all_slots, 0.0)
        weights.update(zip(self.encoding.slots, self.classifier.coefficients.toArray()))
        for term, categories in self.encoding.vocabulary.items():
            baseline = weights[term, categories[0]]
            intercept += baseline
            for category in categories:
                weights[term, category] -= baseline
        return build_weights_table(spark, intercept, weights.items())


@dataclass(frozen=True)
class Forest:
    """A random forest using Gini impurity, bootstrap sampling and square-root feature subsets.

    ``options`` may hold any other parameter of MLlib's ``RandomForestClassifier``.
    """

    name: ClassVar[str] = "forest"

    trees: int = 20
    max_depth: int = 5
    bins: int = 32
    seed: int = 207336481
    options: Mapping[str, object] = field(default_factory=dict)

    def fit(self, freq_df: DataFrame, encoding: Encoding) -> Model:
        """Train on a frequency table of usable rows, exploded so that each flight is bootstrapped independently.

        MLlib seeds its bootstrap per partition. Because the row layout depends only on the data, the same
        flights produce the same forest on any cluster, and a lost partition is recomputed with the same sample.

        MLlib caches four bytes per flight for each feature slot and each tree, and rescans them at every tree
        level. A lock therefore makes large forests train one at a time, which does not affect the results.
        """
        formula = encoding.formula
        freq_df = build_frequency_table(freq_df, formula.columns, COPIES_COLUMN)
        num_distinct, num_flights = freq_df.agg(
            F.count("*"), F.sum(COPIES_COLUMN)
        ).first()
        if num_distinct == 0:
            raise NoUsableRowsError(formula)
        # Partition size grows with the square root of the flight count, up to _MAX_FLIGHTS_PER_TASK.
        num_partitions = math.ceil(
            max(math.sqrt(num_flights) / 50, num_flights / _MAX_FLIGHTS_PER_TASK)
        )
        stages, encoded_df = _encode(
            rebalance_frequency_table(
                freq_df, num_distinct, num_flights, num_partitions
            ),
            encoding,
        )
        exploded_df = encoded_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.col(COPIES_COLUMN)))
        )
        is_large = (
            num_flights
            >= _BUSY_FLIGHTS_PER_CORE
            * freq_df.sparkSession.sparkContext.defaultParallelism
        )
        with _large_forest_lock if is_large else nullcontext():
            forest = self._classifier(formula.label).fit(
                exploded_df.withMetadata(formula.label, nominal_metadata(2))
            )
        return Model(encoding, PipelineModel([*stages, forest]))

    def _classifier(self, label: str) -> RandomForestClassifier:
        params = {
            "numTrees": self.trees,
            "maxDepth": self.max_depth,
            "maxBins": self.bins,
            "seed": self.seed,
        }
        return RandomForestClassifier(
            labelCol=label,
            **{"featureSubsetStrategy": "sqrt", **params, **self.options},
        )


@dataclass(frozen=True)
class Logistic:
    """Unregularised maximum-likelihood logistic regression with an intercept.

    ``options`` may hold any other parameter of MLlib's ``LogisticRegression``.
    """

    name: ClassVar[str] = "logistic"

    max_iterations: int = 100
    tolerance: float = 1e-6
    options: Mapping[str, object] = field(default_factory=dict)

    def fit(self, freq_df: DataFrame, encoding: Encoding) -> Model:
        """Train on a frequency table of usable rows. Weighting by ``copies`` preserves the original likelihood."""
        label = encoding.formula.label
        if freq_df.isEmpty():
            raise NoUsableRowsError(encoding.formula)
        stages, encoded_df = _encode(freq_df, encoding)
        classifier = LogisticRegression(
            labelCol=label,
            weightCol=COPIES_COLUMN,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            **self.options,
        )
        return Model(
            encoding,
            PipelineModel(
                [*stages, classifier.fit(repartition_for_training(encoded_df))]
            ),
        )


Learner = Forest | Logistic
LEARNERS = {learner.name: learner for learner in (Forest(), Logistic())}


def fit_model(
    frame: DataFrame, formula: Formula, learner: Learner, weight: str | None = None
) -> Model:
    """Train on all rows of ``frame`` with no missing terms and a label of 0 or 1."""
    usable_df = build_usable_frequency_table(frame, formula, weight=weight)
    return learner.fit(usable_df, TrainingProfile.of(usable_df, formula).encoding)


def balance_classes(
    freq_df: DataFrame, label: str, class_counts: Mapping[int, int]
) -> DataFrame:
    """Rescale ``copies`` so that both classes have equal total weight, preserving the overall total."""
    weight_per_class = sum(class_counts.values()) / max(len(class_counts), 1)
    class_count = F.when(F.col(label) == 1, class_counts.get(1)).otherwise(
        class_counts.get(0)
    )
    return freq_df.withColumn(
        COPIES_COLUMN, F.col(COPIES_COLUMN) * weight_per_class / class_count
    )


def _encode(
    freq_df: DataFrame, encoding: Encoding
) -> tuple[list[Transformer], DataFrame]:
    """Return the encoding stages and the encoded frequency table, checkpointed because MLlib reads it repeatedly."""
    stages = encoding.stages(freq_df.sparkSession)
    formula = encoding.formula
    encoded_df = PipelineModel(stages).transform(
        freq_df.select(*formula.columns, COPIES_COLUMN)
    )
    label = F.col(formula.label).cast("double").alias(formula.label)
    return stages, checkpoint(encoded_df.select(label, "features", COPIES_COLUMN))
