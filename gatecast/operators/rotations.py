"""Track delay propagation across each aircraft's consecutive legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions.schedule import DAY_MINUTES, scheduled_minute
from gatecast.operators.ordered import running_totals

_LEG_COLUMNS = [
    "flight_id",
    "airline",
    "origin_airport",
    "destination_airport",
    "arrival_delay",
    "late_aircraft_delay",
]
# Each aircraft's legs are partitioned into periods of this length for sorting, with at most one leg per minute.
_PERIOD_MINUTES = 32 * DAY_MINUTES
_MAX_LISTED_TAILS = 1000


def find_delay_chains(flights: DataFrame) -> DataFrame:
    """Return one row per flight that started a delay chain, with its knock-on leg count and delay minutes.

    A leg inherits a delay if it reports a late-aircraft delay and the aircraft's previous leg, scheduled at most
    a day earlier, arrived late at its origin. A chain is a root leg with no inherited delay plus the consecutive
    inheriting legs that follow. Chains can be any length, and no aircraft's legs have to be sorted in a single task.
    """
    chain_legs = (
        _prepare_legs(flights)
        .filter(F.col("inherits") | F.col("may_pass_on"))
        .drop("may_pass_on", "destination_airport")
    )
    flagged_legs = chain_legs.withColumn("roots", (~F.col("inherits")).cast("int"))
    chains = running_totals(
        flagged_legs, ["tail_number"], ["minute"], ["roots"]
    ).groupBy("tail_number", "running_roots")
    totals = chains.agg(
        F.min_by(
            F.struct("flight_id", "airline", "origin_airport", "arrival_delay"),
            "minute",
        ).alias("root"),
        F.count_if("inherits").alias("knock_on_legs"),
        F.sum(F.when(F.col("inherits"), F.col("late_aircraft_delay"))).alias(
            "knock_on_minutes"
        ),
        F.max_by("flight_id", "minute").alias("last_flight_id"),
    )
    return totals.filter("knock_on_legs > 0").select(
        "root.*", "knock_on_legs", "knock_on_minutes", "last_flight_id"
    )


def _prepare_legs(flights: DataFrame) -> DataFrame:
    """Return non-cancelled legs with their scheduled ``minute`` and ``inherits`` and ``may_pass_on`` delay flags."""
    flown_df = flights.filter(F.col("cancelled") == 0).select(
        "tail_number", scheduled_minute().alias("minute"), *_LEG_COLUMNS
    )
    flown_df = flown_df.dropna(subset=["tail_number", "minute"])
    # Deduplicate skewed tail numbers across all tasks first, so their duplicates cannot overload a period's task.
    is_skewed = _is_skewed_tail_number(flights)
    reduced_df = flown_df.filter(~is_skewed).unionByName(
        _deduplicate_legs(flown_df.filter(is_skewed), "tail_number", "minute")
    )

    # Replicate each period's last day into the next period, whose first leg may follow one of those legs.
    leg_period, next_day_period = (
        F.floor((F.col("minute") + offset) / _PERIOD_MINUTES)
        for offset in (0, DAY_MINUTES)
    )
    replicated_df = reduced_df.withColumn(
        "period", F.explode(F.sequence(leg_period, next_day_period))
    )
    # This aggregation and the window share a single shuffle and sort.
    legs = _deduplicate_legs(
        replicated_df.repartition("tail_number", "period"),
        "tail_number",
        "period",
        "minute",
    )
    window = Window.partitionBy("tail_number", "period").orderBy("minute")
    inherits_delay = (
        (F.col("late_aircraft_delay") > 0)
        & (F.lag("arrival_delay").over(window) > 0)
        & (F.lag("destination_airport").over(window) == F.col("origin_airport"))
        & (F.col("minute") - F.lag("minute").over(window) <= DAY_MINUTES)
    )
    # lead() is null for a period's last leg, which can only propagate a delay if it is replicated to the next period.
    may_propagate = F.coalesce(
        F.lead("inherits").over(window), leg_period != next_day_period
    )
    return (
        legs.withColumn("inherits", F.coalesce(inherits_delay, F.lit(False)))
        .withColumn("may_pass_on", may_propagate & (F.col("arrival_delay") > 0))
        .filter(F.col("period") == leg_period)
        .drop("period")
    )


def _deduplicate_legs(legs: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate legs on ``keys``, keeping the one with the smallest ``flight_id``."""
    return (
        legs.groupBy(*keys)
        .agg(F.min(F.struct(*_LEG_COLUMNS)).alias("leg"))
        .select(*keys, "leg.*")
    )


def _is_skewed_tail_number(flights: DataFrame) -> Column:
    """Return a predicate matching tail numbers, such as placeholders, with more flights than a period has minutes.

    If there are more than ``_MAX_LISTED_TAILS`` of them, the predicate matches every row.
    """
    counts = flights.dropna(subset="tail_number").groupBy("tail_number").count()
    hot_keys = [
        row.tail_number
        for row in counts.filter(F.col("count") > _PERIOD_MINUTES).take(
            _MAX_LISTED_TAILS + 1
        )
    ]
    return (
        F.col("tail_number").isin(hot_keys)
        if len(hot_keys) <= _MAX_LISTED_TAILS
        else F.lit(True)
    )
