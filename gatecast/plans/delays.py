"""Delay analysis jobs: departure nowcasting, arrival delay prediction intervals and delay propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.flights import DEPARTURE_DELAY
from gatecast.formula import Formula
from gatecast.functions.classes import is_binary
from gatecast.functions.columns import all_not_null
from gatecast.functions.schedule import month_index, scheduled_minute
from gatecast.operators.confusion import accuracy_pct, confusion_counts
from gatecast.operators.encoding import Encoding
from gatecast.operators.learners import Logistic
from gatecast.operators.ranges import fit_quantile_model, pinball_loss
from gatecast.operators.recent_history import with_recent_history
from gatecast.operators.rotations import find_delay_chains
from gatecast.operators.splits import Split, assign_split, get_train_test_sets
from gatecast.operators.tally import build_usable_frequency_table
from gatecast.session import checkpoint, resolve_output_folder
from gatecast.sources.files import replace_parquet
from gatecast.sources.tables import read_table

NOWCAST_FORMULA = Formula.parse(
    "departure_delay_index ~ airline + scheduled_departure + previous_delay + airport_rate"
)
ARRIVAL_MINUTES_FORMULA = Formula.parse(
    "arrival_delay ~ airline + origin_airport + destination_airport + scheduled_departure + scheduled_arrival"
    " + distance"
)
RANGE_QUANTILES = {"low_minutes": 0.1, "median_minutes": 0.5, "high_minutes": 0.9}


def departure_nowcast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast late departures an hour ahead from the aircraft's previous delay and 12 hours of airport history.

    The latest month is flagged ``held_out`` and a logistic model is trained on earlier months. The model is saved
    under ``nowcast`` with a ``report`` of its confusion counts and accuracy on the holdout month. With only one
    month there is no training data, so no model is saved and every probability is 0.5.
    """
    output_path = resolve_output_folder(spark, output_dir, "nowcast") + "/nowcast"
    label = NOWCAST_FORMULA.label
    required_columns = [
        "year",
        "month",
        "day",
        "scheduled_departure",
        "airline",
        "origin_airport",
        "departure_delay",
        label,
    ]
    flights_df = read_table(spark, data_dir, "flights").select(
        "flight_id", "tail_number", *required_columns
    )
    features_df = with_recent_history(
        flights_df.filter(
            all_not_null([*required_columns, scheduled_minute()]) & is_binary(label)
        )
    )
    features_df = features_df.withColumn(
        "held_out", month_index() == features_df.agg(F.max(month_index())).first()[0]
    )

    train_df = build_usable_frequency_table(
        features_df.filter("NOT held_out"), NOWCAST_FORMULA
    )
    if train_df.isEmpty():
        scored_df = features_df.withColumn("probability", F.lit(0.5))
    else:
        model = Logistic().fit(train_df, Encoding.learn(features_df, NOWCAST_FORMULA))
        model.save(spark, f"{output_path}/model")
        scored_df = model.score(features_df)
    label_col = F.col(label).cast("double").alias("label")
    result_df = scored_df.select(
        "flight_id",
        label_col,
        "previous_delay",
        "airport_rate",
        "held_out",
        "probability",
    )
    test_df = result_df.filter("held_out").withColumnRenamed(
        "probability", "prediction"
    )
    report_df = confusion_counts(test_df, DEPARTURE_DELAY.positive_label).select(
        "*", accuracy_pct()
    )
    replace_parquet(report_df, f"{output_path}/report")
    return result_df


def arrival_delay_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Predict each held-out flight's arrival delay in minutes, as a median with an 80% prediction interval.

    The model is saved under ``arrival_ranges`` with a ``report`` of its mean pinball ``loss``, summed over the
    three quantiles, and its interval coverage (``share_inside``).
    """
    output_path = (
        resolve_output_folder(spark, output_dir, "arrival_ranges") + "/arrival_ranges"
    )
    usable_df = (
        read_table(spark, data_dir, "flights")
        .select("flight_id", *ARRIVAL_MINUTES_FORMULA.columns)
        .dropna()
    )
    train_df, test_df = get_train_test_sets(
        usable_df.select("*", assign_split("flight_id", split.test_share, split.seed))
    )
    model = fit_quantile_model(train_df, ARRIVAL_MINUTES_FORMULA, RANGE_QUANTILES)
    model.write().session(spark).overwrite().save(f"{output_path}/model")

    intervals_df = checkpoint(
        model.transform(test_df).select("flight_id", "arrival_delay", *RANGE_QUANTILES)
    )
    delay = F.col("arrival_delay")
    loss = sum(
        pinball_loss(delay, F.col(name), quantile)
        for name, quantile in RANGE_QUANTILES.items()
    )
    is_in_interval = delay.between(F.col("low_minutes"), F.col("high_minutes")).cast(
        "int"
    )
    report_df = intervals_df.agg(F.count("*"), F.avg(loss), F.avg(is_in_interval)).toDF(
        "test_rows", "loss", "share_inside"
    )
    replace_parquet(report_df, f"{output_path}/report")
    return intervals_df


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace propagated delays through each aircraft's legs back to the originating flight."""
    return find_delay_chains(read_table(spark, data_dir, "flights"))
