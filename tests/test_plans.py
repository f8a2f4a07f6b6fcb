"""Physical plan tests for column pruning, predicate pushdown, shuffle counts and Python UDF usage."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from gatecast.operators import bounded
from gatecast.plans import (
    deliveries,
    evaluation,
    features,
    ingestion,
    scoring,
    training,
    upkeep,
)
from gatecast.session import get_shared_folder
from gatecast.sources.csv_fields import HEADER
from tests.awkward_tables import VALID_LINE

FOREST_JOBS = {
    scoring.forest_score,
    scoring.forest_explanations,
    scoring.partial_dependence,
    upkeep.forest_leaf_refresh,
}
EXPECTED_SHUFFLES = {
    ingestion.preview: 0,
    features.train_test_split: 0,
    features.one_hot_encode: 0,
    features.formula_features: 0,
    features.outcome_rates_by_feature: 1,
    scoring.logistic_score: 0,
    scoring.forest_score: 0,
    scoring.forest_explanations: 0,
    scoring.expected_disruptions: 1,
    evaluation.wrong_predictions: 0,
    evaluation.confusion_counts: 1,
    evaluation.accuracy: 1,
    evaluation.class_metrics: 1,
    evaluation.approx_monthly_auc: 1,
}
# These counts include the shuffles upstream of each checkpoint and write.
EXPECTED_TOTAL_SHUFFLES = {
    ingestion.csv_quarantine: 1,
    ingestion.airport_extract: 0,
    evaluation.parquet_sink: 0,
    evaluation.confusion_matrix: 1,
    training.logistic_fit: 1,
    training.forest_fit: 4,
}


@pytest.fixture
def plans_of(spark, small_dir, capsys, monkeypatch):
    """Return a function that runs a job and captures the plan of each checkpoint and write, then of its result."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: df.explain("formatted") or original_write(df)),
    )

    def capture_plans(job, source: str = small_dir) -> list[str]:
        job(spark, source).explain("formatted")
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    return capture_plans


@pytest.fixture
def plan_of(plans_of):
    return lambda job: plans_of(job)[-1]


@pytest.mark.parametrize(
    "job", dict.fromkeys([*EXPECTED_SHUFFLES, *EXPECTED_TOTAL_SHUFFLES])
)
def test_no_cross_joins_extra_shuffles_or_unexpected_python_udfs(plans_of, job):
    plans = plans_of(job)
    combined_plans = "".join(plans)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", combined_plans
    )
    assert bool(re.search("ArrowEvalPython|InArrow|InPandas", combined_plans)) == (
        job in FOREST_JOBS
    )
    assert plans[-1].count(") ArrowEvalPython") <= 1
    if job in EXPECTED_SHUFFLES:
        assert plans[-1].count(") Exchange") == EXPECTED_SHUFFLES[job]
    if job in EXPECTED_TOTAL_SHUFFLES:
        assert combined_plans.count(") Exchange") == EXPECTED_TOTAL_SHUFFLES[job]


def test_csv_scan_avoids_joins_and_shuffles_regardless_of_file_count(
    plans_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(bounded, "BROADCAST_LIMIT_BYTES", -1)
    for index in range(20):
        (tmp_path / f"{index}.csv").write_text(
            f"{HEADER if index % 2 else 'no header'}\n{VALID_LINE}\n"
        )
    (scan_plan,) = (
        plan
        for plan in plans_of(deliveries.csv_scan, str(tmp_path))
        if "Scan text" in plan
    )
    assert not re.search("Exchange|Join", scan_plan)


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<flight_id:bigint>" in plan_of(features.train_test_split)
    assert (
        "ReadSchema: struct<task:string,model:string,label:double,prediction:double>"
        in plan_of(evaluation.accuracy)
    )
    route_schema = "ReadSchema: struct<flight_id:bigint,airline:string,origin_airport:string,destination_airport:string>"
    assert route_schema in plan_of(evaluation.accuracy_by_segment)


def test_filters_are_pushed_down(plan_of):
    assert "LessThanOrEqual(flight_id," in plan_of(ingestion.preview)
    assert "EqualTo(task,arrival_delay)" in plan_of(evaluation.missed_delay_causes)


@pytest.mark.parametrize("job", [scoring.riskiest_departures, evaluation.error_slices])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit.*\n.*\nArguments: .*, Partial", plan_of(job))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
