"""Test table maintenance jobs: incremental batches, idempotent reruns and persisted output."""

from __future__ import annotations

import shutil

import pandas as pd
import pytest

from gatecast.plans import get_reference_sql, upkeep
from gatecast.sources.keyed_table import KeyedTable
from gatecast.sources.tables import SCHEMAS, read_table
from tests.support import assert_matches_sql, assert_same_rows, read_pandas


@pytest.fixture
def with_part_of(awkward_dir, tmp_path):
    """Return a factory that copies the dataset, keeping only one part file for each of the given tables."""

    def copy_subset(part: int, *tables: str) -> str:
        def get_ignored_files(directory: str, names: list[str]) -> list[str]:
            is_partial_table = any(
                directory.endswith(f"/{table}.parquet") for table in tables
            )
            return [
                name
                for name in names
                if is_partial_table and name != f"part-{part}.parquet"
            ]

        return str(
            shutil.copytree(
                awkward_dir,
                tmp_path / f"{'-'.join(tables)}-{part}",
                ignore=get_ignored_files,
            )
        )

    return copy_subset


def test_vocabulary_indices_are_stable_and_batch_replay_is_idempotent(
    spark, awkward_dir, with_part_of, tmp_path
):
    output_dir, indices = str(tmp_path / "output"), {}
    batch_dirs = [with_part_of(part, "flight_plans") for part in range(3)]
    for data_dir in (*batch_dirs, batch_dirs[0]):
        vocabulary_df = upkeep.vocabulary_extension(spark, data_dir, output_dir)
        previous_indices = indices
        indices = {row[:2]: row.category_index for row in vocabulary_df.collect()}
        assert previous_indices.items() <= indices.items()
    for _, group in vocabulary_df.toPandas().groupby("feature"):
        assert sorted(group.category_index) == list(range(len(group)))
    full_load_df = upkeep.vocabulary_extension(spark, awkward_dir)
    assert_same_rows(
        vocabulary_df.drop("category_index"), full_load_df.drop("category_index")
    )


def test_vocabulary_does_not_double_count_plans_as_table_grows(
    spark, awkward_dir, with_part_of, tmp_path, monkeypatch
):
    def inject_failure(*_):
        raise OSError("stopped")

    output_dir = str(tmp_path / "output")
    initial_entries = {
        row[:3]
        for row in upkeep.vocabulary_extension(
            spark, with_part_of(0, "flight_plans"), output_dir
        ).collect()
    }
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(upkeep, "extend_vocabulary", inject_failure)
        upkeep.vocabulary_extension(spark, with_part_of(1, "flight_plans"), output_dir)
    incremental_df, full_load_df = (
        upkeep.vocabulary_extension(spark, awkward_dir, path)
        for path in (output_dir, None)
    )
    assert initial_entries <= {row[:3] for row in incremental_df.collect()}
    assert_same_rows(
        incremental_df.drop("category_index"), full_load_df.drop("category_index")
    )


def test_backfill_processes_new_rows_and_updates_only_labels(
    spark, awkward_dir, with_part_of, tmp_path
):
    output_dir = str(tmp_path / "output")
    upkeep.label_backfill(spark, with_part_of(0, "forecasts", "flights"), output_dir)
    for _ in range(2):
        result_df = upkeep.label_backfill(spark, awkward_dir, output_dir)
        assert_matches_sql(result_df, awkward_dir, get_reference_sql("label_backfill"))
    written_df = KeyedTable(
        spark, f"{output_dir}/forecasts", SCHEMAS["forecasts"], ["forecast_id"]
    ).read()
    assert_same_rows(
        written_df.drop("label"),
        read_table(spark, awkward_dir, "forecasts").drop("label"),
    )


def test_late_arriving_label_overwrites_backfilled_label(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    updated_dir = str(tmp_path / "later")
    assert (
        upkeep.label_backfill(spark, small_dir, output_dir)
        .where("action = 'filled'")
        .count()
        > 0
    )
    read_table(spark, small_dir, "forecasts").fillna({"label": 9.0}).write.parquet(
        f"{updated_dir}/forecasts.parquet"
    )
    shutil.copy(f"{small_dir}/flights.parquet", updated_dir)
    assert_matches_sql(
        upkeep.label_backfill(spark, updated_dir, output_dir),
        updated_dir,
        get_reference_sql("label_backfill"),
    )


def test_outcome_merge_is_independent_of_batching(
    spark, awkward_dir, with_part_of, tmp_path
):
    output_dir = str(tmp_path / "output")
    partial_plans_dir = with_part_of(2, "outcome_reports", "flight_plans")
    later_batch_dirs = [with_part_of(part, "outcome_reports") for part in (0, 1)]
    for data_dir in (partial_plans_dir, *later_batch_dirs, later_batch_dirs[0]):
        result_df = upkeep.outcome_merge(spark, data_dir, output_dir)
    assert_matches_sql(result_df, awkward_dir, get_reference_sql("outcome_merge"))

    plans_df = KeyedTable(
        spark, f"{output_dir}/labelled_plans", SCHEMAS["flight_plans"], ["plan_id"]
    ).read()
    assert_same_rows(plans_df, read_table(spark, awkward_dir, "flight_plans"))
    unmatched_df = KeyedTable(
        spark, f"{output_dir}/set_aside", SCHEMAS["outcome_reports"], ["report_id"]
    ).read()
    unmatched_sql = (
        "SELECT DISTINCT * FROM outcome_reports ANTI JOIN flight_plans USING (plan_id)"
    )
    assert_matches_sql(unmatched_df, awkward_dir, unmatched_sql)


def test_leaf_refresh_preserves_splits_and_keeps_node_counts_consistent(
    spark, small_dir, tmp_path
):
    leaves_pdf = upkeep.forest_leaf_refresh(spark, small_dir, str(tmp_path)).toPandas()
    key_cols = ["task", "tree", "node"]
    count_cols = ["count_0", "count_1"]
    data_dirs = (small_dir, tmp_path / "refreshed")
    old_pdf, new_pdf = (
        read_pandas(path, "stored_trees").set_index(key_cols).sort_index()
        for path in data_dirs
    )
    pd.testing.assert_frame_equal(
        new_pdf.drop(columns=count_cols), old_pdf.drop(columns=count_cols)
    )

    deltas_pdf = (new_pdf[count_cols] - old_pdf[count_cols])[old_pdf.kind == "leaf"]
    assert (
        deltas_pdf.to_numpy().tolist()
        == leaves_pdf.sort_values(key_cols)[["new_0", "new_1"]].to_numpy().tolist()
    )
    splits_pdf = new_pdf[new_pdf.kind != "leaf"].reset_index()
    left_counts, right_counts = (
        new_pdf.loc[
            list(zip(splits_pdf.task, splits_pdf.tree, splits_pdf[child_col])),
            count_cols,
        ].to_numpy()
        for child_col in ("left_node", "right_node")
    )
    assert (splits_pdf[count_cols].to_numpy() == left_counts + right_counts).all()
