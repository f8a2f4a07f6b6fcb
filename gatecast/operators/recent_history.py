"""Point-in-time aircraft and airport features, as of a given lead time before scheduled departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions.columns import explode_rows
from gatecast.functions.schedule import DAY_MINUTES, scheduled_minute
from gatecast.operators.joins import salted_join
from gatecast.session import checkpoint


def with_recent_history(
    flights: DataFrame, lead_minutes: int = 60, lookback_minutes: int = 720
) -> DataFrame:
    """Add ``previous_delay`` and ``airport_rate`` to flights that have a valid departure time, delay and label.

    A flight is observed at the later of its scheduled and actual departure. Each flight's lookback window covers
    flights observed from ``lookback_minutes`` to ``lead_minutes`` before its scheduled departure. Within that window,
    ``previous_delay`` is the delay of the aircraft's latest flight (ties go to the highest id), and ``airport_rate``
    is the fraction of late departures from the origin airport. Both default to 0 if there are no such flights.
    """
    observed_minute = F.col("minute") + F.greatest("departure_delay", F.lit(0))
    timed_flights = flights.withColumn("minute", scheduled_minute()).withColumn(
        "known", observed_minute
    )

    def aggregate_as_of(aggregate: Column, key: str, minutes_before: int) -> Column:
        window = Window.partitionBy(key, "day").orderBy("minute")
        return aggregate.over(
            window.rangeBetween(Window.unboundedPreceding, -minutes_before)
        )

    def sum_over_lookback(count_column: str) -> Column:
        total = F.sum(F.coalesce(count_column, F.lit(0)))
        lags = (lead_minutes, lookback_minutes + 1)
        cumulative, expired = (
            F.coalesce(aggregate_as_of(total, "origin_airport", lag), F.lit(0))
            for lag in lags
        )
        return cumulative - expired

    latest_agg = F.max(
        F.when(F.col("is_news"), F.struct("known", "flight_id", "departure_delay"))
    ).alias("latest")
    last_flight = aggregate_as_of(F.max("latest"), "tail_number", lead_minutes)
    previous_delay = F.when(
        last_flight.known >= F.col("minute") - lookback_minutes,
        last_flight.departure_delay,
    )
    is_late = F.col("is_news") & (F.col("departure_delay_index") == 1)
    departure_aggs = [
        F.count_if("is_news").alias("departures"),
        F.count_if(is_late).alias("late"),
    ]
    airport_rate = F.try_divide(
        sum_over_lookback("late"), sum_over_lookback("departures")
    )

    enriched_df = timed_flights
    for key, minute_aggs, name, expr in (
        ("tail_number", [latest_agg], "previous_delay", previous_delay),
        ("origin_airport", departure_aggs, "airport_rate", airport_rate),
    ):
        join_key = F.struct(key, "minute").alias("moment")
        feature_df = (
            _build_timeline(timed_flights, key, minute_aggs, lookback_minutes)
            .withColumn(name, expr)
            .filter("is_asked")
        )
        feature_df = feature_df.select(join_key, name)
        enriched_df = salted_join(
            enriched_df.select("*", join_key),
            feature_df,
            "moment",
            spread_by="flight_id",
            how="left",
        )
        enriched_df = checkpoint(enriched_df.drop("moment").fillna(0, name))
    return enriched_df.drop("minute", "known")


def _build_timeline(
    timed_flights: DataFrame, key: str, minute_aggs: list[Column], lookback_minutes: int
) -> DataFrame:
    """Build one row per ``key`` and ``minute`` in which a flight is scheduled (``is_asked``) or observed.

    Each row is replicated into every later ``day`` whose lookback includes it. A window partitioned by key and day
    therefore has all the history it needs, with at most one row per minute even for skewed keys.
    """
    event_rows = explode_rows(
        {"minute": F.col("due"), "is_news": False},
        {"minute": F.col("known"), "is_news": True},
    )
    events = (
        timed_flights.dropna(subset=key)
        .withColumnRenamed("minute", "due")
        .select("*", event_rows)
    )
    minute_stats = events.groupBy(key, "minute").agg(
        F.bool_or(~F.col("is_news")).alias("is_due"), *minute_aggs
    )
    event_day, last_day = (
        F.floor((F.col("minute") + offset) / DAY_MINUTES)
        for offset in (0, lookback_minutes)
    )
    replicated_df = minute_stats.withColumn(
        "day", F.explode(F.sequence(event_day, last_day))
    )
    return replicated_df.withColumn(
        "is_asked", F.col("is_due") & (F.col("day") == event_day)
    )
