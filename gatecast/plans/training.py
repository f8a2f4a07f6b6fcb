"""Jobs that train models on historical flights.

The first six are holdout studies; ``plans.study`` describes what they write and return. Their ``source`` is
either a data folder with a ``flights`` table or a path to CSV files with headers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatecast.flights import (
    ARRIVAL_DELAY,
    CANCELLATION,
    DEPARTURE_DELAY,
    TASKS,
    Task,
    get_required_columns,
)
from gatecast.operators.airports import filter_by_airport
from gatecast.operators.encoding import TrainingProfile
from gatecast.operators.forest_nodes import to_stored_trees, compute_gain_importance
from gatecast.operators.learners import (
    Forest,
    Learner,
    Logistic,
    Model,
    balance_classes,
    fit_model,
)
from gatecast.operators.splits import Split
from gatecast.operators.tally import (
    COPIES_COLUMN,
    build_frequency_table,
    build_usable_frequency_table,
)
from gatecast.plans.deliveries import csv_scan
from gatecast.plans.scoring import saved_model_score
from gatecast.plans.study import score_test_set, get_model_folder, run_study, save_model
from gatecast.session import checkpoint, run_in_parallel, resolve_output_folder
from gatecast.sources.files import replace_parquet
from gatecast.sources.tables import SCHEMAS, has_table, read_table


def cancellation_forest(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    split: Split = Split(),
    forest: Forest = Forest(),
) -> DataFrame:
    """Train, save and evaluate a random forest that predicts cancellations."""
    return _run_single_model_study(
        spark, source, output_dir, CANCELLATION, forest, split
    )


def departure_delay_forest(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    split: Split = Split(),
    forest: Forest = Forest(),
) -> DataFrame:
    """Train, save and evaluate a random forest that predicts late departures."""
    return _run_single_model_study(
        spark, source, output_dir, DEPARTURE_DELAY, forest, split
    )


def arrival_delay_forest(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    split: Split = Split(),
    forest: Forest = Forest(),
) -> DataFrame:
    """Train, save and evaluate a random forest that predicts late arrivals."""
    return _run_single_model_study(
        spark, source, output_dir, ARRIVAL_DELAY, forest, split
    )


def cancellation_logistic(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Train, save and evaluate a logistic model that predicts cancellations."""
    return _run_single_model_study(
        spark, source, output_dir, CANCELLATION, Logistic(), split
    )


def departure_delay_logistic(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Train, save and evaluate a logistic model that predicts late departures."""
    return _run_single_model_study(
        spark, source, output_dir, DEPARTURE_DELAY, Logistic(), split
    )


def arrival_delay_logistic(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Train, save and evaluate a logistic model that predicts late arrivals."""
    return _run_single_model_study(
        spark, source, output_dir, ARRIVAL_DELAY, Logistic(), split
    )


def airport_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    airport: str | None = None,
) -> DataFrame:
    """Run the six-model study on one airport's inbound and outbound flights. Defaults to the busiest airport."""
    folder = resolve_output_folder(spark, output_dir, "airport_report")
    study = run_study(
        filter_by_airport(read_table(spark, data_dir, "flights"), airport),
        folder,
        key="flight_id",
    )
    return replace_parquet(study.report, f"{folder}/report")


def holdout_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: Split = Split(),
    forest: Forest = Forest(),
) -> DataFrame:
    """Train all six models and log their test set predictions for error analysis.

    The job writes a ``forecasts`` table alongside the models and their ``report``, so the output folder can be
    used as the data folder for evaluation jobs such as ``wrong_predictions``, ``roc_auc`` and ``best_threshold``.
    """
    folder = resolve_output_folder(spark, output_dir, "holdout_forecasts")
    flights = read_table(spark, data_dir, "flights")
    study = run_study(
        flights, folder, learners=[forest, Logistic()], key="flight_id", split=split
    )
    scores = score_test_set(flights, study, "flight_id", split)
    now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    forecasts = scores.withColumns(
        {"forecast_id": F.monotonically_increasing_id(), "scored_at": now}
    )
    replace_parquet(
        forecasts.to(StructType.fromDDL(SCHEMAS["forecasts"])),
        f"{folder}/forecasts.parquet",
    )
    replace_parquet(study.report, f"{folder}/report")
    return scores


def forest_fit(
    spark: SparkSession,
    data_dir: str,
    trees: int = Forest.trees,
    max_depth: int = Forest.max_depth,
    bins: int = Forest.bins,
    seed: int = Forest.seed,
) -> DataFrame:
    """Train a cancellation forest on all usable flights and return its in-sample predictions."""
    flights = read_table(spark, data_dir, "flights")
    formula = CANCELLATION.formula
    usable_counts = build_usable_frequency_table(flights, formula)
    model = Forest(trees, max_depth, bins, seed).fit(
        usable_counts, TrainingProfile.of(usable_counts, formula).encoding
    )
    return _score_usable_flights(flights, usable_counts, model)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a departure delay logistic model on all usable flights and return its weights by feature name."""
    flights = read_table(spark, data_dir, "flights")
    return fit_model(flights, DEPARTURE_DELAY.formula, Logistic()).named_weights(spark)


def weighted_cancellation_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a cancellation model with balanced class weights, and score the usable flights.

    Cancellations are so rare that an unweighted model seldom predicts one; weighting trades accuracy for recall.
    """
    flights = read_table(spark, data_dir, "flights")
    formula = CANCELLATION.formula
    learner = Logistic()
    usable_counts = build_usable_frequency_table(flights, formula)
    profile = TrainingProfile.of(usable_counts, formula)
    model = learner.fit(
        balance_classes(usable_counts, formula.label, profile.label_rows),
        profile.encoding,
    )
    folder = resolve_output_folder(spark, output_dir, "weighted_logistic")
    save_model(spark, model, learner, f"{folder}/weighted_logistic/{CANCELLATION.name}")
    return _score_usable_flights(flights, usable_counts, model)


def forest_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a departure delay forest, then reload it and score the planned flights."""
    return _save_and_score_plans(spark, data_dir, output_dir, DEPARTURE_DELAY, Forest())


def logistic_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an arrival delay logistic model, then reload it and score the planned flights."""
    return _save_and_score_plans(spark, data_dir, output_dir, ARRIVAL_DELAY, Logistic())


def forest_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every split and leaf of an arrival delay forest trained on all usable flights."""
    folder = resolve_output_folder(spark, output_dir, "forest_nodes")
    return _train_and_save_forest(
        folder,
        _build_task_frequency_table(spark, data_dir, [ARRIVAL_DELAY]),
        ARRIVAL_DELAY,
    )


def forest_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three forests and rank each task's features by their share of the total Gini gain."""
    folder = resolve_output_folder(spark, output_dir, "forest_importance")

    def compute_task_importances(frequency_table: DataFrame, task: Task) -> DataFrame:
        return compute_gain_importance(
            _train_and_save_forest(folder, frequency_table, task), task.formula.terms
        )

    rank = F.row_number().over(
        Window.partitionBy("task").orderBy(F.desc("gain_share"), "feature")
    )
    importances = _run_for_all_tasks(spark, data_dir, compute_task_importances)
    return importances.select(
        "task", rank.alias("place"), "feature", "splits", "gain_share"
    )


def forest_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three forests and write them as a new ``stored_trees`` table for the scoring jobs."""
    folder = resolve_output_folder(spark, output_dir, "forest_export")

    def build_stored_trees(frequency_table: DataFrame, task: Task) -> DataFrame:
        return to_stored_trees(_train_and_save_forest(folder, frequency_table, task))

    return replace_parquet(
        _run_for_all_tasks(spark, data_dir, build_stored_trees),
        f"{folder}/stored_trees.parquet",
    )


def logistic_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three logistic models and write them as a new ``stored_weights`` table for the scoring jobs."""
    folder = resolve_output_folder(spark, output_dir, "logistic_export")

    def build_stored_weights(frequency_table: DataFrame, task: Task) -> DataFrame:
        return fit_model(
            frequency_table, task.formula, Logistic(), COPIES_COLUMN
        ).serving_weights(spark)

    weights = _run_for_all_tasks(spark, data_dir, build_stored_weights)
    return replace_parquet(weights, f"{folder}/stored_weights.parquet")


def _run_single_model_study(
    spark: SparkSession,
    source: str,
    output_dir: str | None,
    task: Task,
    learner: Learner,
    split: Split,
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, "study")
    if has_table(spark, source, "flights"):
        flights = read_table(spark, source, "flights")
        key = "flight_id"
    else:
        flights = csv_scan(spark, source, folder)
        key = None
    return run_study(flights, folder, [task], [learner], key, split).report.drop(
        "task", "model"
    )


def _score_usable_flights(
    flights: DataFrame, usable_counts: DataFrame, model: Model
) -> DataFrame:
    formula = model.encoding.formula
    scored = model.score_like(
        flights.filter(formula.is_usable()).select("flight_id", *formula.columns),
        usable_counts,
    )
    label = F.col(formula.label).cast("double").alias("label")
    return scored.select("flight_id", label, "probability", "prediction")


def _save_and_score_plans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    task: Task,
    learner: Learner,
) -> DataFrame:
    path = (
        get_model_folder(
            resolve_output_folder(spark, output_dir, "saved_model"), learner, task
        )
        + "/model"
    )
    fit_model(read_table(spark, data_dir, "flights"), task.formula, learner).save(
        spark, path
    )
    return saved_model_score(spark, data_dir, path)


def _train_and_save_forest(
    output_dir: str, frequency_table: DataFrame, task: Task
) -> DataFrame:
    learner = Forest()
    model = fit_model(frequency_table, task.formula, learner, COPIES_COLUMN)
    return save_model(
        frequency_table.sparkSession,
        model,
        learner,
        get_model_folder(output_dir, learner, task),
    )


def _build_task_frequency_table(
    spark: SparkSession, data_dir: str, tasks: Iterable[Task]
) -> DataFrame:
    return build_frequency_table(
        read_table(spark, data_dir, "flights"), get_required_columns(tasks)
    )


def _run_for_all_tasks(
    spark: SparkSession,
    data_dir: str,
    result_of: Callable[[DataFrame, Task], DataFrame],
) -> DataFrame:
    """Run ``result_of`` for each task and union the results with a ``task`` column, scanning the flights once."""
    frequency_table = checkpoint(
        _build_task_frequency_table(spark, data_dir, TASKS.values())
    )
    results = run_in_parallel(
        spark, [partial(result_of, frequency_table, task) for task in TASKS.values()]
    )
    results_with_task = [
        result.select(F.lit(name).alias("task"), "*")
        for name, result in zip(TASKS, results)
    ]
    return reduce(DataFrame.unionByName, results_with_task)
