"""Jobs that evaluate the logged ``forecasts`` of each task and model against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.flights import CATEGORICAL_FEATURES, MODEL_KEY, get_task_positive_label
from gatecast.functions.classes import DEFAULT_THRESHOLD
from gatecast.operators import calibration, confusion, diagnostics, ranking, sketches
from gatecast.operators.joins import join_flights
from gatecast.session import resolve_output_folder
from gatecast.sources.files import replace_partitioned_by_model
from gatecast.sources.tables import read_table

_OUTPUT_COLUMNS = ("forecast_id", "flight_id", *MODEL_KEY, "label", confusion.BINARIZED)


def parquet_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write forecasts as Parquet partitioned by model and task, overwriting earlier ones, and read them back."""
    output_path = (
        resolve_output_folder(spark, output_dir, "evaluation") + "/scored_rows"
    )
    return replace_partitioned_by_model(_read_forecasts(spark, data_dir), output_path)


def binarize(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Binarize each logged score: 1 if strictly above the threshold, otherwise 0."""
    binarized_df = confusion.binarize(
        _read_forecasts(spark, data_dir), "prediction", confusion.BINARIZED, threshold
    )
    return binarized_df.select("forecast_id", confusion.BINARIZED)


def wrong_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts whose predicted class differs from the true label."""
    return confusion.filter_incorrect_predictions(
        _read_forecasts(spark, data_dir)
    ).select(*_OUTPUT_COLUMNS)


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts whose predicted class matches the true label."""
    return confusion.filter_correct_predictions(
        _read_forecasts(spark, data_dir)
    ).select(*_OUTPUT_COLUMNS)


def errors_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's incorrect forecasts per true label."""
    return confusion.errors_by_label(_read_forecasts(spark, data_dir), MODEL_KEY)


def correct_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's correct forecasts per true label."""
    return confusion.count_correct_by_label(_read_forecasts(spark, data_dir), MODEL_KEY)


def class_count_lookup(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """Return each model's incorrect and correct counts for one class, with 0 where the class has no rows."""
    return confusion.class_counts(_read_forecasts(spark, data_dir), label, MODEL_KEY)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's true and false positives and negatives, using its task's positive label."""
    return confusion.confusion_counts(
        _read_forecasts(spark, data_dir), get_task_positive_label(), MODEL_KEY
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's 2x2 confusion matrix to its own partition and return all the matrices."""
    matrices_df = confusion.confusion_matrix(
        _read_forecasts(spark, data_dir), MODEL_KEY
    )
    return replace_partitioned_by_model(
        matrices_df,
        resolve_output_folder(spark, output_dir, "evaluation") + "/confusion_matrices",
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy as a percentage."""
    return confusion.accuracy(_read_forecasts(spark, data_dir), MODEL_KEY)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, and the baseline accuracy of a constant prediction."""
    return confusion.class_metrics(_read_forecasts(spark, data_dir), MODEL_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and accuracy at thresholds from 0 to 1."""
    return confusion.threshold_sweep(
        _read_forecasts(spark, data_dir), get_task_positive_label(), MODEL_KEY
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's threshold that maximizes F1 for disruptions, since 0.5 flags almost no cancellations."""
    return ranking.find_best_cutoff(_read_forecasts(spark, data_dir), MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, with disrupted flights as the positive class."""
    return ranking.compute_ranking_metrics(_read_forecasts(spark, data_dir), MODEL_KEY)


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of disruptions captured by the highest-risk deciles of flights."""
    return ranking.compute_decile_lift(
        _read_forecasts(spark, data_dir), MODEL_KEY, tie_break="forecast_id"
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed disruption rates in each probability bin."""
    return calibration.build_calibration_table(
        _read_forecasts(spark, data_dir), MODEL_KEY
    )


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing mapping from each model's scores to observed disruption rates."""
    return calibration.fit_isotonic_regression(
        _read_forecasts(spark, data_dir), MODEL_KEY
    )


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's errors by airline, origin airport and route."""
    dimensions = {
        "airline": F.col("airline"),
        "origin_airport": F.col("origin_airport"),
        "route": F.concat("origin_airport", F.lit("-"), "destination_airport"),
    }
    return diagnostics.segment_accuracy(
        _read_forecasts_with_flights(spark, data_dir), MODEL_KEY, dimensions
    )


def error_slices(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Find each model's worst-performing slices across all combinations of airline, airports and weekday."""
    slice_columns = [*CATEGORICAL_FEATURES, "day_of_week"]
    return diagnostics.find_worst_slices(
        _read_forecasts_with_flights(spark, data_dir),
        MODEL_KEY,
        slice_columns,
        count=count,
        spread_by="origin_airport",
    )


def missed_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the late arrivals that the models miss by cause, including their delay minutes."""
    return diagnostics.summarize_missed_delay_causes(
        _read_forecasts(spark, data_dir), read_table(spark, data_dir, "flights")
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of forest and logistic forecasts on the same flights using McNemar's test."""
    return diagnostics.compute_mcnemar_test(_read_forecasts(spark, data_dir))


def rolling_accuracy(
    spark: SparkSession, data_dir: str, window_days: int = 28
) -> DataFrame:
    """Track each model's accuracy over a rolling window (28 days by default) to detect when it needs retraining."""
    return diagnostics.rolling_accuracy(
        _read_forecasts(spark, data_dir), MODEL_KEY, window_days
    )


def accuracy_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's accuracy, allowing for correlated errors within a day."""
    return diagnostics.bootstrap_accuracy_interval(
        _read_forecasts(spark, data_dir), MODEL_KEY
    )


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC in a single pass."""
    month_start = F.trunc(F.col("scored_at").cast("date"), "month")
    monthly_df = _read_forecasts(spark, data_dir).withColumn("month_start", month_start)
    return sketches.estimate_auc(monthly_df, [*MODEL_KEY, "month_start"])


def approx_alert_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score thresholds that would flag the top 10%, 5% and 1% of each airport's flights."""
    departures_df = _read_forecasts_with_flights(spark, data_dir).filter(
        F.col("origin_airport").isNotNull()
    )
    return sketches.estimate_alert_cutoffs(
        departures_df, [*MODEL_KEY, "origin_airport"]
    )


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts")


def _read_forecasts_with_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_flights(
        _read_forecasts(spark, data_dir), read_table(spark, data_dir, "flights")
    )
