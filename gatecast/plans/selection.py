"""Jobs for model selection, hyperparameter tuning and model promotion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gatecast.flights import ARRIVAL_DELAY, CANCELLATION, DEPARTURE_DELAY, TASKS
from gatecast.functions.classes import sigmoid
from gatecast.operators import holdout, validation
from gatecast.operators.bounded import create_small_dataframe
from gatecast.operators.grouped_logistic import fit_per_group
from gatecast.operators.learners import LEARNERS, Forest, Logistic, fit_model
from gatecast.operators.linear_scoring import add_margin
from gatecast.operators.tally import COPIES_COLUMN, frequency_weighted_mean, sum_copies
from gatecast.plans.study import get_model_folder, save_model
from gatecast.session import resolve_output_folder
from gatecast.sources.files import replace_parquet
from gatecast.sources.registry import ModelRegistry
from gatecast.sources.tables import read_table

# The default forest, and an alternative with fewer but deeper trees.
FOREST_CANDIDATES = (
    Forest(trees=20, max_depth=5, bins=32),
    Forest(trees=10, max_depth=10, bins=30),
)
PENALTIES = (0.001, 0.01, 0.1, 1.0)
TRAINING_SHARES = (0.1, 0.25, 0.5, 1.0)

# Divided by 1000 for the per-airport models, so that one penalty suits both numeric and one-hot features.
_COLUMNS_IN_THOUSANDS = ("flight_number", "scheduled_departure")
_PROMOTION_SCHEMA = "train_rows bigint, test_rows bigint, stored_brier double, new_brier double, promoted boolean"


def forest_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate two forest configurations for departure delays and save the best model."""
    flights = read_table(spark, data_dir, "flights")
    results, model = holdout.tune_forest(
        flights, DEPARTURE_DELAY.formula, FOREST_CANDIDATES, "flight_id"
    )
    folder = get_model_folder(
        resolve_output_folder(spark, output_dir, "forest_tuning"),
        Forest(),
        DEPARTURE_DELAY,
    )
    save_model(spark, model, Forest(), folder)
    return results


def learning_curve(
    spark: SparkSession, data_dir: str, task: str = DEPARTURE_DELAY.name
) -> DataFrame:
    """Evaluate both learners at increasing training set sizes, to show whether more data helps."""
    flights = read_table(spark, data_dir, "flights")
    learners = list(LEARNERS.values())
    curve = holdout.learning_curve(
        flights, TASKS[task].formula, learners, "flight_id", TRAINING_SHARES
    )
    return curve.select(F.lit(task).alias("task"), "*")


def logistic_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Return out-of-fold logistic regression predictions of arrival delay for every usable flight."""
    flights = read_table(spark, data_dir, "flights")
    return validation.cross_validate(flights, ARRIVAL_DELAY.formula, "flight_id", folds)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the departure delay logistic model without each term in turn, to measure its contribution."""
    return validation.ablate_terms(
        read_table(spark, data_dir, "flights"), DEPARTURE_DELAY.formula
    )


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the cancellation logistic model's regularization path. Penalties keep rare airports' weights finite."""
    return validation.compute_regularization_path(
        read_table(spark, data_dir, "flights"), CANCELLATION.formula, PENALTIES
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the departure delay model on each month after training it on the preceding months."""
    return validation.backtest(
        read_table(spark, data_dir, "flights"), DEPARTURE_DELAY.formula
    )


def blend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of the forest and logistic model forecasts for each task."""
    return validation.blend_forecasts(read_table(spark, data_dir, "forecasts"))


def per_airport_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one departure delay model for each origin airport, and write all their weights to one table.

    ``airport_models`` holds each airport's fitted model. ``airport_weights`` has one row per airport and term,
    with weights that apply to unscaled features, as in ``stored_weights``.
    """
    folder = resolve_output_folder(spark, output_dir, "per_airport_models")
    scaled = read_table(spark, data_dir, "flights").withColumns(
        {name: F.col(name) / 1000 for name in _COLUMNS_IN_THOUSANDS}
    )
    models = replace_parquet(
        fit_per_group(scaled, "origin_airport", DEPARTURE_DELAY.formula),
        f"{folder}/airport_models",
    )
    unscaled_weight = F.col("weight") / F.when(
        F.col("feature").isin(*_COLUMNS_IN_THOUSANDS), 1000
    ).otherwise(1)
    weights = models.select("origin_airport", F.inline("weights")).withColumn(
        "weight", unscaled_weight
    )
    replace_parquet(weights, f"{folder}/airport_weights")
    return models.drop("weights")


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    task: str = DEPARTURE_DELAY.name,
) -> DataFrame:
    """Retrain a logistic model and promote it only if it outperforms the serving model on the latest month.

    ``output_dir`` is a model registry; a new registry starts by serving the model from ``stored_weights``.
    The candidate is trained on all earlier months and registered whether or not it is promoted. The models are
    compared by Brier score on the latest month's flights, excluding those with categories unseen in training.
    """
    registry = ModelRegistry(
        spark, resolve_output_folder(spark, output_dir, "model_registry"), task
    )
    serving_version = registry.in_service()
    if serving_version is None:
        serving_version = registry.add(
            read_table(spark, data_dir, "stored_weights").filter(F.col("task") == task)
        )
        registry.put_in_service(serving_version)

    formula = TASKS[task].formula
    period = F.col(validation.PERIOD_COLUMN)
    monthly_counts = validation.build_monthly_frequency_table(
        read_table(spark, data_dir, "flights"), formula
    )
    latest_period = monthly_counts.agg(F.max(period)).first()[0]
    train = monthly_counts.filter(period < latest_period)
    train_rows = sum_copies(train)
    if train_rows == 0:
        return create_small_dataframe(
            spark, [(0, 0, None, None, False)], _PROMOTION_SCHEMA
        )

    weights = fit_model(train, formula, Logistic(), COPIES_COLUMN).serving_weights(
        spark
    )
    candidate_version = registry.add(weights.withColumn("task", F.lit(task)))
    test = validation.filter_seen_categories(
        monthly_counts, formula.string_terms(monthly_counts)
    ).filter(period == latest_period)
    test_rows, serving_brier, candidate_brier = _compute_brier_scores(
        test, registry, [serving_version, candidate_version]
    )
    promoted = test_rows > 0 and candidate_brier < serving_brier
    if promoted:
        registry.put_in_service(candidate_version)
    return create_small_dataframe(
        spark,
        [(train_rows, test_rows, serving_brier, candidate_brier, promoted)],
        _PROMOTION_SCHEMA,
    )


def _compute_brier_scores(
    test: DataFrame, registry: ModelRegistry, versions: Sequence[int]
) -> Row:
    """Return the weighted row count of the ``test`` frequency table, followed by each version's Brier score."""
    for version in versions:
        test = add_margin(
            test, registry.weights(version), registry.task
        ).withColumnRenamed("margin", f"v{version}")
    label = F.col(TASKS[registry.task].label)
    scores = [
        frequency_weighted_mean((sigmoid(f"v{version}") - label) ** 2)
        for version in versions
    ]
    return test.agg(F.coalesce(F.sum(COPIES_COLUMN), F.lit(0)), *scores).first()
