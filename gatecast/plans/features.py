"""Jobs that encode, split and profile flights before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.flights import (
    ARRIVAL_DELAY,
    CANCELLATION,
    CATEGORICAL_FEATURES,
    DEPARTURE_DELAY,
    NUMERIC_FEATURES,
    TASKS,
)
from gatecast.formula import Formula
from gatecast.functions.randomness import DEFAULT_SEED
from gatecast.functions.schedule import departure_hour, distance_band
from gatecast.operators import profiling, sketches
from gatecast.operators.splits import TEST_SHARE, assign_split
from gatecast.operators.vocabulary import (
    fit_vocabulary,
    encode_one_hot,
    build_sparse_vector_entries,
)
from gatecast.sources.tables import read_table

_PRE_DEPARTURE_NUMERIC_COLUMNS = (
    "month",
    "day_of_week",
    "flight_number",
    "scheduled_departure",
    "distance",
)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index airlines and airports by frequency, which determines their slots in the feature vector."""
    return fit_vocabulary(
        read_table(spark, data_dir, "flights"), CATEGORICAL_FEATURES
    ).drop("categories")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each flight's airline and airports, dropping each feature's rarest category."""
    return encode_one_hot(
        read_table(spark, data_dir, "flights"), "flight_id", CATEGORICAL_FEATURES
    )


def formula_features(
    spark: SparkSession, data_dir: str, formula: str = str(CANCELLATION.formula)
) -> DataFrame:
    """Return the non-zero entries of the labelled feature vectors defined by ``label ~ a + b + ...``.

    Flights with a null term are excluded. Labels are passed through without validation, including nulls.
    """
    parsed_formula = Formula.parse(formula)
    flights_df = read_table(spark, data_dir, "flights")
    complete_df = flights_df.filter(parsed_formula.is_complete()).withColumn(
        "label", F.col(parsed_formula.label).cast("double")
    )
    entries_df = build_sparse_vector_entries(
        complete_df, parsed_formula, history=flights_df, keep=["flight_id", "label"]
    )
    return entries_df.select("flight_id", "slot", "slot_name", "value", "label")


def encode_flight_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all planned flights, including those with unseen or missing values, using the historical vocabulary."""
    plans_df = read_table(spark, data_dir, "flight_plans")
    flights_df = read_table(spark, data_dir, "flights")
    return build_sparse_vector_entries(
        plans_df,
        ARRIVAL_DELAY.formula,
        history=flights_df,
        keep=["plan_id"],
        drop_rarest=False,
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each flight to the training or test set using a deterministic pseudorandom split."""
    return read_table(spark, data_dir, "flights").select(
        "flight_id", assign_split("flight_id", test_share, seed)
    )


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each task's usable rows and report whether its models can be trained."""
    readiness_df = profiling.check_training_readiness(
        read_table(spark, data_dir, "flights"), list(TASKS.values())
    )
    return readiness_df.select(
        "task",
        "missing_feature_rows",
        "bad_label_rows",
        "usable_rows",
        "ones",
        F.col("distinct_values")[0].alias("airlines"),
        F.col("distinct_values")[1].alias("airports"),
        "trainable",
    )


def delay_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the threshold and polarity of both delay labels, and count the rows that violate them."""
    delay_column_by_task = {
        DEPARTURE_DELAY: "departure_delay",
        ARRIVAL_DELAY: "arrival_delay",
    }
    return profiling.audit_delay_labels(
        read_table(spark, data_dir, "flights"), delay_column_by_task
    )


def outcome_rates_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation and delay rates by airline, airport and hour, as a baseline for the models."""
    features = {name: F.col(name) for name in CATEGORICAL_FEATURES} | {
        "departure_hour": departure_hour()
    }
    return profiling.compute_outcome_rates(
        read_table(spark, data_dir, "flights"), list(TASKS.values()), features
    )


def feature_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pre-departure feature by how well its best single split separates late departures."""
    flights_df = read_table(spark, data_dir, "flights")
    return profiling.find_best_splits(
        flights_df,
        DEPARTURE_DELAY.label,
        CATEGORICAL_FEATURES,
        _PRE_DEPARTURE_NUMERIC_COLUMNS,
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training data and planned flights."""
    features = {name: F.col(name) for name in CATEGORICAL_FEATURES}
    features |= {"departure_hour": departure_hour(), "distance_band": distance_band()}
    flights_df = read_table(spark, data_dir, "flights")
    plans_df = read_table(spark, data_dir, "flight_plans")
    return profiling.compute_feature_drift(flights_df, plans_df, features)


def approx_feature_bins(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges for each numeric feature, as needed by random forests."""
    return sketches.estimate_bin_edges(
        read_table(spark, data_dir, "flights"), NUMERIC_FEATURES, bins
    )


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct destinations, aircraft and services per airport, which determine their encoding widths."""
    departures_df = read_table(spark, data_dir, "flights").filter(
        F.col("origin_airport").isNotNull()
    )
    columns_by_metric = {
        "destinations": ["destination_airport"],
        "aircraft": ["tail_number"],
        "services": ["airline", "flight_number"],
    }
    estimates_df = sketches.estimate_distinct_counts(
        departures_df, ["origin_airport"], columns_by_metric
    )
    return estimates_df.withColumnRenamed("row_count", "flight_rows")
