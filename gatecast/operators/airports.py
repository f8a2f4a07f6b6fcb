"""Filter flights by airport and resolve numeric airport codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.columns import all_not_null
from gatecast.operators.joins import lookup_join, salted_join
from gatecast.session import checkpoint

AIRPORT_COLUMNS = ["origin_airport", "destination_airport"]

# Identifies a scheduled service, which flies the same route regardless of date.
_SERVICE_KEY = ["airline", "flight_number", "scheduled_departure"]


def filter_by_airport(flights: DataFrame, airport: str | None = None) -> DataFrame:
    """Return the flights from or to ``airport``, which defaults to the airport with the most departures."""
    if airport is None:
        departures = (
            flights.filter(F.col("origin_airport").isNotNull())
            .groupBy("origin_airport")
            .count()
        )
        busiest = departures.orderBy(F.desc("count"), "origin_airport").first()
        airport = busiest.origin_airport if busiest else None
    return flights.filter(
        (F.col("origin_airport") == airport) | (F.col("destination_airport") == airport)
    )


def resolve_codes(flights: DataFrame) -> DataFrame:
    """Map each five-digit ``code`` to its most likely ``airport``, or null if the schedule has no match.

    Each of a code's ``occurrences`` votes for the most frequent airport name for the same service and column.
    ``votes`` counts the occurrences with a match, and ``airport_votes`` counts the votes for the selected airport.
    Ties are broken by name in code point order. The flights are scanned once and pre-aggregated before the shuffle.
    """
    unpivoted = flights.unpivot(_SERVICE_KEY, AIRPORT_COLUMNS, "side", "value").dropna(
        subset="value"
    )
    counts = checkpoint(
        unpivoted.groupBy(
            F.struct(*_SERVICE_KEY, "side").alias("stop"), "value"
        ).count()
    )
    is_code = F.col("value").rlike(r"\A[0-9]{5}\z")
    has_service_key = all_not_null(f"stop.{name}" for name in _SERVICE_KEY)
    airport_by_stop = (
        counts.filter(~is_code & has_service_key)
        .groupBy("stop")
        .agg(_most_frequent("value")["value"].alias("airport"))
    )
    votes = salted_join(
        counts.filter(is_code), airport_by_stop, "stop", spread_by="value", how="left"
    )
    vote_counts = votes.groupBy(F.col("value").alias("code"), "airport").agg(
        F.sum("count").alias("count")
    )
    return vote_counts.groupBy("code").agg(
        _most_frequent("airport")["airport"].alias("airport"),
        F.sum("count").alias("occurrences"),
        F.sum(F.when(F.col("airport").isNotNull(), F.col("count")).otherwise(0)).alias(
            "votes"
        ),
        F.max(F.when(F.col("airport").isNotNull(), F.col("count")).otherwise(0)).alias(
            "airport_votes"
        ),
    )


def replace_codes(flights: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Replace each resolved code in ``flights`` with its airport, leaving all other values unchanged."""
    result = flights
    for column in AIRPORT_COLUMNS:
        airport_lookup = (
            code_mapping.select("code", "airport").dropna().toDF(column, "_name")
        )
        result = lookup_join(result, airport_lookup, column, "left")
        result = result.withColumn(column, F.coalesce("_name", column)).select(
            *flights.columns
        )
    return result


def _most_frequent(column: str) -> Column:
    """Build an aggregate that returns a struct containing the non-null ``column`` value with the highest ``count``."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct(-F.col("count"), column)))
