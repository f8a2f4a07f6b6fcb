"""Holdout study pipeline: encode, split, train, save, score and evaluate, for any tasks and learners.

Each model is written to ``<output_dir>/<learner>/<task>``, which contains:

``model``             the fitted model with its encoding
``trees``             one row per node (forests only)
``label_results``     correct and incorrect test prediction counts per label
``confusion_matrix``  the 2x2 confusion matrix on the test set

Outputs are overwritten, and the split and the learners are seeded, so an interrupted run can safely be
retried.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gatecast.flights import TASKS, Task, get_required_columns
from gatecast.operators.bounded import create_small_dataframe
from gatecast.operators.confusion import CONFUSION_CELLS, label_rows, matrix_rows
from gatecast.operators.encoding import TrainingProfile
from gatecast.operators.forest_nodes import describe_trees
from gatecast.operators.holdout import holdout_metrics, score_weighted_rows
from gatecast.operators.joins import lookup_join
from gatecast.operators.learners import LEARNERS, Forest, Learner, Model
from gatecast.operators.splits import (
    Split,
    assign_split,
    split_frequency_table,
    get_train_test_sets,
)
from gatecast.operators.tally import COPIES_COLUMN, build_frequency_table, sum_copies
from gatecast.session import checkpoint, run_in_parallel
from gatecast.sources.files import replace_parquet

REPORT_SCHEMA = (
    "task string, model string, usable_rows bigint, rejected_rows bigint, feature_count int, "
    "positive_label int, test_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy_pct double, auc double"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _PreparedData:
    """A task's training profile and train/test sets, computed once and shared by all learners."""

    task: Task
    profile: TrainingProfile
    rejected_rows: int
    train: DataFrame
    test: DataFrame


@dataclass(frozen=True)
class StudyResult:
    """A study's ``report`` (one ``REPORT_SCHEMA`` row per model) and ``models``, keyed by task and learner name.

    ``test_tallies`` maps each task name to the frequency table of its test set.
    """

    report: DataFrame
    models: Mapping[tuple[str, str], Model]
    test_tallies: Mapping[str, DataFrame]


def run_study(
    flights: DataFrame,
    output_dir: str,
    tasks: Sequence[Task] = tuple(TASKS.values()),
    learners: Sequence[Learner] = tuple(LEARNERS.values()),
    key: str | None = None,
    split: Split = Split(),
) -> StudyResult:
    """Train and evaluate each learner for each task on a train/test split of the usable flights.

    The flights are scanned once, regardless of the number of models. With a unique ``key`` column, a flight's
    ``split`` assignment stays stable as the table grows. Fails before training, naming the column, if a label
    or categorical feature has fewer than two distinct usable values.
    """
    spark = flights.sparkSession
    if key:
        frequency_table = checkpoint(
            build_frequency_table(
                flights,
                [
                    *get_required_columns(tasks),
                    assign_split(key, split.test_share, split.seed),
                ],
            )
        )
    else:
        frequency_table = checkpoint(
            split_frequency_table(
                build_frequency_table(flights, get_required_columns(tasks)),
                split.test_share,
                split.seed,
            )
        )
    prepare = partial(_prepare_task_data, frequency_table, sum_copies(frequency_table))
    prepared = run_in_parallel(spark, [partial(prepare, task) for task in tasks])
    runs = [
        partial(_train_and_evaluate, data, learner, output_dir)
        for data in prepared
        for learner in learners
    ]
    results = run_in_parallel(spark, runs)
    report = create_small_dataframe(spark, (row for row, _ in results), REPORT_SCHEMA)
    return StudyResult(
        report,
        {row[:2]: model for row, model in results},
        {data.task.name: data.test for data in prepared},
    )


def score_test_set(
    flights: DataFrame, study: StudyResult, key: str, split: Split = Split()
) -> DataFrame:
    """Return row-level test predictions for a study that was run with the same ``key`` and ``split``.

    There is one row per test flight, ``task`` and ``model``, with its ``label``, ``raw_score``, ``prediction``
    (the probability of label 1) and ``binarized_prediction``. Each model scores each distinct feature
    combination once, and the scores are joined back to the flights with a single join per task.
    """
    _, test = get_train_test_sets(
        flights.withColumn("split", assign_split(key, split.test_share, split.seed))
    )

    def score_task(task: str) -> DataFrame:
        models = {
            learner: model
            for (name, learner), model in study.models.items()
            if name == task
        }
        formula = next(iter(models.values())).encoding.formula
        terms = F.struct(*formula.terms).alias("terms")
        combinations = study.test_tallies[task].select(*formula.terms).distinct()
        scores = [
            model.score(combinations, with_raw_score=True).select(
                terms,
                F.lit(learner).alias("model"),
                "raw_score",
                "probability",
                "prediction",
            )
            for learner, model in models.items()
        ]
        test_flights = test.filter(formula.is_usable()).select(
            key, terms, F.col(formula.label).cast("double").alias("label")
        )
        return lookup_join(
            test_flights, checkpoint(reduce(DataFrame.union, scores)), "terms"
        ).select(
            key,
            F.lit(task).alias("task"),
            "model",
            "label",
            "raw_score",
            F.col("probability").alias("prediction"),
            F.col("prediction").alias("binarized_prediction"),
        )

    task_scores = run_in_parallel(
        flights.sparkSession, [partial(score_task, task) for task in study.test_tallies]
    )
    return reduce(DataFrame.union, task_scores)


def _prepare_task_data(tallied: DataFrame, all_rows: int, task: Task) -> _PreparedData:
    """Profile and split a task's usable rows. The encoding is fitted first, so it covers all test categories."""
    task_columns = [*task.formula.columns, "split"]
    usable_counts = tallied.filter(task.formula.is_usable())
    if {*task_columns, COPIES_COLUMN} != set(tallied.columns):
        usable_counts = checkpoint(
            build_frequency_table(usable_counts, task_columns, COPIES_COLUMN)
        )
    profile = TrainingProfile.of(usable_counts, task.formula)
    profile.require_trainable()
    _log.info("%s: %d of %d rows are usable", task.name, profile.rows, all_rows)
    return _PreparedData(
        task, profile, all_rows - profile.rows, *get_train_test_sets(usable_counts)
    )


def _train_and_evaluate(
    data: _PreparedData, learner: Learner, output_dir: str
) -> tuple[tuple, Model]:
    spark = data.train.sparkSession
    task = data.task
    encoding = data.profile.encoding
    folder = get_model_folder(output_dir, learner, task)
    model = learner.fit(data.train, encoding)

    def evaluate() -> Row:
        metrics = holdout_metrics(
            score_weighted_rows(model, data.test), task.positive_label
        ).first()
        # Both tables treat label 1 as positive, so reverse the counts when the task's positive label is 0.
        counts = [
            metrics[cell]
            for cell in (
                CONFUSION_CELLS
                if task.positive_label == 1
                else reversed(CONFUSION_CELLS)
            )
        ]
        confusion_counts = create_small_dataframe(
            spark, [counts], ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)
        )
        replace_parquet(
            confusion_counts.select(label_rows()), f"{folder}/label_results"
        )
        replace_parquet(
            confusion_counts.select(matrix_rows()), f"{folder}/confusion_matrix"
        )
        return metrics

    metrics, _ = run_in_parallel(
        spark, [evaluate, lambda: save_model(spark, model, learner, folder)]
    )
    _log.info("%s %s: %s", task.name, learner.name, metrics.asDict())
    dataset_stats = (data.profile.rows, data.rejected_rows, len(encoding.slots))
    return (
        task.name,
        learner.name,
        *dataset_stats,
        task.positive_label,
        *metrics,
    ), model


def get_model_folder(output_dir: str, learner: Learner, task: Task) -> str:
    return f"{output_dir}/{learner.name}/{task.name}"


def save_model(
    spark: SparkSession, model: Model, learner: Learner, folder: str
) -> DataFrame | None:
    """Save ``model`` in ``folder``. For a forest, also write and return its ``trees`` table."""
    model.save(spark, f"{folder}/model")
    if not isinstance(learner, Forest):
        return None
    return replace_parquet(
        describe_trees(spark, f"{folder}/model", model.encoding), f"{folder}/trees"
    )
