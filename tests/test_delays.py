"""Tests for the nowcast against a brute-force reference, prediction intervals on held-out flights, and delay chains."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.operators import rotations
from gatecast.operators.learners import Model
from gatecast.operators.recent_history import with_recent_history
from gatecast.operators.rotations import find_delay_chains
from gatecast.plans import delays
from gatecast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    build_design_matrix,
    fit_reference_logistic,
    sigmoid,
    read_pandas,
    collect_sorted_rows,
    run_sql,
    is_within_five_sigma,
)

RECENT_HISTORY_SQL = """
WITH timed AS (
    SELECT *, (try(make_date(year, month, day)) - DATE '1970-01-01') * 1440
        + scheduled_departure // 100 * 60 + scheduled_departure % 100 AS due,
        due + greatest(departure_delay, 0) AS known
    FROM flights
    WHERE scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60 AND departure_delay_index IN (0, 1)
        AND airline IS NOT NULL AND origin_airport IS NOT NULL AND departure_delay IS NOT NULL
), used AS (SELECT * FROM timed WHERE due IS NOT NULL)
SELECT flight_id,
    (SELECT coalesce(last(h.departure_delay ORDER BY h.known, h.flight_id), 0) FROM used h
        WHERE h.tail_number = f.tail_number AND f.due - h.known BETWEEN 60 AND 720),
    (SELECT coalesce(avg(h.departure_delay_index), 0) FROM used h
        WHERE h.origin_airport = f.origin_airport AND f.due - h.known BETWEEN 60 AND 720),
    year * 12 + month = (SELECT max(year * 12 + month) FROM used)
FROM used f
"""
DEPARTURE_TIME_SCHEMA = "year int, month int, day int, scheduled_departure int"
LEG_SCHEMA = f"flight_id long, tail_number string, airline string, {DEPARTURE_TIME_SCHEMA}, arrival_delay int, late_aircraft_delay int"


def when(timestamp: datetime) -> tuple[int, int, int, int]:
    return (
        timestamp.year,
        timestamp.month,
        timestamp.day,
        100 * timestamp.hour + timestamp.minute,
    )


def test_nowcast_matches_reference_history_and_fit(spark, data_dir, tmp_path):
    result_df = delays.departure_nowcast(spark, data_dir, str(tmp_path))
    history_df = result_df.select(
        "flight_id", "previous_delay", "airport_rate", "held_out"
    )
    assert_same_rows(history_df, run_sql(data_dir, RECENT_HISTORY_SQL).fetchall())

    scored_pdf = result_df.toPandas().merge(read_pandas(data_dir, "flights"))
    design_matrix = build_design_matrix(scored_pdf, delays.NOWCAST_FORMULA.terms)
    train_mask = ~scored_pdf.held_out
    expected = sigmoid(
        design_matrix
        @ fit_reference_logistic(
            design_matrix[train_mask], scored_pdf.label[train_mask]
        )
    )
    assert scored_pdf.probability.notna().all()
    assert (scored_pdf.probability - expected)[
        scored_pdf.airline.isin(scored_pdf.airline[train_mask])
    ].abs().mean() <= 0.002
    is_correct = (scored_pdf.probability > 0.5) == (scored_pdf.label == 1)
    assert pd.read_parquet(tmp_path / "nowcast/report").accuracy_pct[
        0
    ] == pytest.approx(100 * is_correct[~train_mask].mean())
    assert (
        Model.load(spark, f"{tmp_path}/nowcast/model").encoding.formula
        == delays.NOWCAST_FORMULA
    )


def test_history_window_bounds_are_inclusive_across_midnight(spark):
    departed_at = datetime(2023, 12, 31, 22, 30)
    rows = [(0, *when(departed_at - timedelta(minutes=30)), 30, 1)]
    rows += [
        (gap, *when(departed_at + timedelta(minutes=gap)), 9999, 0)
        for gap in (59, 60, 720, 721)
    ]
    flights_df = spark.createDataFrame(
        rows,
        f"flight_id long, {DEPARTURE_TIME_SCHEMA}, departure_delay int, departure_delay_index int",
    )
    flights_df = flights_df.withColumns(
        {"tail_number": F.lit("V1"), "origin_airport": F.lit("JW4")}
    )
    history_df = with_recent_history(flights_df).select(
        "flight_id", "previous_delay", "airport_rate"
    )
    assert_same_rows(
        history_df,
        [(0, 0, 0.0), (59, 0, 0.0), (60, 30, 1.0), (720, 30, 1.0), (721, 0, 0.0)],
    )


def test_single_month_nowcast_has_no_training_data(spark, small_dir, tmp_path):
    march_df = read_table(spark, small_dir, "flights").where(
        "year = 2023 AND month = 3"
    )
    march_df.write.parquet(f"{tmp_path}/flights.parquet")
    result_df = delays.departure_nowcast(spark, str(tmp_path))
    assert collect_sorted_rows(
        result_df.select("held_out", "probability").distinct()
    ) == [(True, 0.5)]


def test_prediction_intervals_are_calibrated_and_beat_airline_baseline(
    spark, medium_dir, tmp_path
):
    intervals_pdf = delays.arrival_delay_ranges(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    usable_pdf = read_pandas(medium_dir, "flights").dropna(
        subset=list(delays.ARRIVAL_MINUTES_FORMULA.columns)
    )
    test_pdf = intervals_pdf.merge(usable_pdf)
    train_pdf = usable_pdf[~usable_pdf.flight_id.isin(intervals_pdf.flight_id)]
    assert len(test_pdf) == len(intervals_pdf) and is_within_five_sigma(
        len(test_pdf), len(usable_pdf), 0.3
    )
    assert test_pdf.median_minutes.between(
        test_pdf.low_minutes, test_pdf.high_minutes
    ).all()

    pinball_loss = baseline_loss = 0
    for name, quantile in delays.RANGE_QUANTILES.items():
        error = test_pdf.arrival_delay - test_pdf[name]
        assert (error < 0).mean() <= quantile + 0.04 and (
            error <= 0
        ).mean() >= quantile - 0.04
        baseline = test_pdf.airline.map(
            train_pdf.groupby("airline").arrival_delay.quantile(quantile)
        )
        baseline_error = test_pdf.arrival_delay - baseline.fillna(
            train_pdf.arrival_delay.quantile(quantile)
        )
        pinball_loss += (error * (quantile - (error < 0))).mean()
        baseline_loss += (baseline_error * (quantile - (baseline_error < 0))).mean()
    assert pinball_loss < 0.98 * baseline_loss
    coverage = test_pdf.arrival_delay.between(
        test_pdf.low_minutes, test_pdf.high_minutes
    ).mean()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/arrival_ranges/report"),
        [(len(test_pdf), float(pinball_loss), float(coverage))],
    )

    unseen_df = spark.createDataFrame(
        [("new", "new", "new", -1, 99_999, 2**31 - 1)],
        list(delays.ARRIVAL_MINUTES_FORMULA.terms),
    )
    saved_model = PipelineModel.load(f"{tmp_path}/arrival_ranges/model")
    predictions_df = saved_model.transform(unseen_df).select(*delays.RANGE_QUANTILES)
    assert (np.abs(predictions_df.first()) < 200).all()


def test_delay_chain_spans_months_until_gap_exceeds_one_day(spark):
    departure_times = [
        datetime(2023, 1, 1) + timedelta(days=day, minutes=day >= 200)
        for day in range(203)
    ]
    rows = [(day, *when(timestamp)) for day, timestamp in enumerate(departure_times)]
    flights_df = spark.createDataFrame(rows, f"flight_id long, {DEPARTURE_TIME_SCHEMA}")
    constants = {
        "airline": "QV7",
        "tail_number": "V1",
        "origin_airport": "JW4",
        "destination_airport": "JW4",
    }
    constants |= {"cancelled": 0, "arrival_delay": 20, "late_aircraft_delay": 10}
    chains_df = find_delay_chains(
        flights_df.withColumns(
            {name: F.lit(value) for name, value in constants.items()}
        )
    )
    assert_same_rows(
        chains_df,
        [(0, "QV7", "JW4", 20, 199, 1990, 199), (200, "QV7", "JW4", 20, 2, 20, 202)],
    )


def make_round_trips(spark, rows: list[tuple]) -> DataFrame:
    constants = {"origin_airport": "JW4", "destination_airport": "JW4", "cancelled": 0}
    return spark.createDataFrame(rows, LEG_SCHEMA).withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )


@pytest.fixture
def numbered_legs(monkeypatch) -> list[DataFrame]:
    """Capture the legs that each ``find_delay_chains`` call passes to ``running_totals`` for chain assignment."""
    running_totals = rotations.running_totals
    captured_dfs = []
    monkeypatch.setattr(
        rotations,
        "running_totals",
        lambda *args: captured_dfs.append(args[0]) or running_totals(*args),
    )
    return captured_dfs


def get_shuffle_keys(df: DataFrame, capsys) -> list[tuple[str, str]]:
    df.explain()
    return re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", capsys.readouterr().out
    )


def test_legs_are_shuffled_once_and_filtered_to_chain_members(
    spark, numbered_legs, capsys
):
    rows = [
        (hour, "V1", "QV7", 2023, 1, 10, 100 * hour, 20, 10 * (hour in (5, 6)))
        for hour in range(24)
    ]
    assert_same_rows(
        find_delay_chains(make_round_trips(spark, rows)),
        [(4, "QV7", "JW4", 20, 2, 20, 6)],
    )
    assert get_shuffle_keys(numbered_legs[0], capsys) == [("tail_number", "period")]
    assert collect_sorted_rows(numbered_legs[0].select("flight_id")) == [
        (4,),
        (5,),
        (6,),
    ]


@pytest.mark.parametrize("max_listed", [1, 0], ids=["listed", "too many to list"])
def test_skewed_legs_are_deduplicated_before_period_shuffle(
    spark, numbered_legs, capsys, monkeypatch, max_listed
):
    monkeypatch.setattr(rotations, "_MAX_LISTED_TAILS", max_listed)
    rows = [
        (hour, tail, "QV7", 2023, 1, 10, 100 * hour, 20, 10)
        for hour, tail in enumerate(["V1", "V1", "V2", "V2"])
    ]
    duplicates_df = (
        spark.range(10, 50_000)
        .toDF("flight_id")
        .crossJoin(make_round_trips(spark, rows[:1]).drop("flight_id"))
    )
    chains_df = find_delay_chains(
        make_round_trips(spark, rows).unionByName(duplicates_df)
    )
    assert_same_rows(
        chains_df, [(0, "QV7", "JW4", 20, 1, 10, 1), (2, "QV7", "JW4", 20, 1, 10, 3)]
    )
    assert get_shuffle_keys(numbered_legs[0], capsys) == [
        ("tail_number", "period"),
        ("tail_number", "minute"),
    ]


def test_chain_root_is_found_regardless_of_departure_date(spark):
    start_times = [
        datetime(2023, 1, 1) + timedelta(days=day, minutes=minute)
        for day in range(40)
        for minute in (0, 1439)
    ]
    rows = [
        (
            2 * index + day_offset,
            f"V{index}",
            "QV7",
            *when(start_time + timedelta(days=day_offset)),
            20,
            10,
        )
        for index, start_time in enumerate(start_times)
        for day_offset in (0, 1)
    ]
    expected = [
        (root_id, "QV7", "JW4", 20, 1, 10, root_id + 1)
        for root_id in range(0, len(rows), 2)
    ]
    assert_same_rows(find_delay_chains(make_round_trips(spark, rows)), expected)


def test_delay_chains_handle_nulls_duplicate_ids_and_empty_input(spark):
    day = (2023, 1, 10)
    rows = [
        (1, "V1", "QV7", *day, 800, 0, 0),
        (1, "V1", None, *day, 800, 30, None),
        (2, "V1", "QV7", *day, 900, None, 15),
        (2, "V1", "QV7", *day, 900, None, 15),
        (3, "V1", "QV7", *day, 900, 40, 25),
        (4, "V1", "QV7", *day, 1000, 20, 10),
        (5, "V1", "QV7", *day, 1075, 0, 0),
        (6, "V1", "QV7", *day, None, 0, 0),
        (None, "V1", "QV7", *day, 2400, 5, 5),
        (7, None, "QV7", *day, 800, 20, 0),
        (8, None, "QV7", *day, 900, 20, 10),
        (9, "", "", *day, 800, 20, 0),
        (9, "", "", *day, 900, 20, 10),
    ]
    expected = [
        (1, None, "JW4", 30, 1, 15, 2),
        (4, "QV7", "JW4", 20, 1, 5, None),
        (9, "", "JW4", 20, 1, 10, 9),
    ]
    assert_same_rows(find_delay_chains(make_round_trips(spark, rows)), expected)
    assert find_delay_chains(make_round_trips(spark, [])).isEmpty()
