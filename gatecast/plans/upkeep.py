"""Maintenance jobs that update stored tables as outcomes and new flights arrive. All are idempotent."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.flights import CATEGORICAL_FEATURES, LABELS, TASKS
from gatecast.operators.forest_insight import count_flights_per_node
from gatecast.operators.outcomes import (
    backfill_forecast_labels,
    with_outcomes,
    find_orphan_reports,
)
from gatecast.operators.vocabulary import (
    count_categories,
    extend_vocabulary,
    fit_vocabulary,
)
from gatecast.session import checkpoint, run_in_parallel, resolve_output_folder
from gatecast.sources.files import replace_parquet
from gatecast.sources.keyed_table import KeyedTable
from gatecast.sources.tables import read_table

VOCABULARY_SCHEMA = "feature string, category string, category_index int, row_count bigint, is_new boolean"


def vocabulary_extension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the plans' new airlines and airports to the stored vocabulary, preserving existing indices.

    A new table is initialized from historical flights. Each plan is counted once, even across repeated or
    overlapping batches: new plans are first recorded in ``counted_plans``, then every recorded batch missing
    from the vocabulary is merged. This also recovers a run that was interrupted between the two steps.
    """
    folder = resolve_output_folder(spark, output_dir, "vocabulary")
    table = KeyedTable(
        spark, f"{folder}/vocabulary", VOCABULARY_SCHEMA, ["feature", "category"]
    )
    if not table.exists():
        initial_vocabulary = fit_vocabulary(
            read_table(spark, data_dir, "flights"), CATEGORICAL_FEATURES
        )
        table.replace(initial_vocabulary.withColumn("is_new", F.lit(False)))
    plans = read_table(spark, data_dir, "flight_plans").select(
        "plan_id", *CATEGORICAL_FEATURES
    )
    counted_plans = KeyedTable(
        spark, f"{folder}/counted_plans", plans.schema, ["plan_id"]
    )
    new_plans = plans.join(counted_plans.read(), "plan_id", "left_anti")
    if not new_plans.isEmpty():
        counted_plans.upsert(new_plans, f"delivery_{uuid.uuid4().hex}")
    merged_tags = set(table.tags())
    for batch_tag in counted_plans.tags():
        if batch_tag not in merged_tags:
            counts = count_categories(
                counted_plans.written_with(batch_tag), CATEGORICAL_FEATURES
            )
            table.upsert(extend_vocabulary(table.read(), counts), batch_tag)
    return table.read()


def label_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing labels in a stored copy of the forecasts from the recorded flight outcomes.

    A forecast's ``action`` is ``kept`` if it already had a label, ``filled`` if backfilled, otherwise ``pending``.
    """
    forecasts = read_table(spark, data_dir, "forecasts")
    source = forecasts.withColumn(
        "action", F.when(F.col("label").isNull(), "pending").otherwise("kept")
    )
    path = resolve_output_folder(spark, output_dir, "label_backfill") + "/forecasts"
    table = KeyedTable(spark, path, source.schema, ["forecast_id"])
    table.upsert(_find_new_or_relabelled_forecasts(source, table.read()))
    backfilled = backfill_forecast_labels(
        table.read(), read_table(spark, data_dir, "flights")
    )
    table.upsert(backfilled.withColumn("action", F.lit("filled")))
    return table.read().select("forecast_id", "label", "action")


def outcome_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a batch of outcome reports into the planned flights to build the next period's labelled table.

    ``reports`` stores the deduplicated report history, so late and replayed batches are handled correctly.
    Only new plans and those referenced by the batch are upserted into ``labelled_plans``. Orphan reports
    are held in ``set_aside`` until a matching plan arrives.
    """
    folder = resolve_output_folder(spark, output_dir, "outcome_merge")
    plans = read_table(spark, data_dir, "flight_plans")
    batch = read_table(spark, data_dir, "outcome_reports")
    reports = KeyedTable(spark, f"{folder}/reports", batch.schema, ["report_id"])
    orphan_reports = KeyedTable(
        spark, f"{folder}/set_aside", batch.schema, ["report_id"]
    )
    labelled_plans = KeyedTable(
        spark,
        f"{folder}/labelled_plans",
        with_outcomes(plans, batch).schema,
        ["plan_id"],
    )

    upserted_reports = reports.upsert(batch.distinct())
    affected_plans, reports_to_match = plans, upserted_reports
    if labelled_plans.exists():
        unaffected_plans = labelled_plans.read().join(
            upserted_reports.select("plan_id").distinct(), "plan_id", "left_anti"
        )
        affected_plans = plans.join(unaffected_plans, "plan_id", "left_anti")
    if orphan_reports.exists():
        reports_to_match = upserted_reports.unionByName(
            orphan_reports.read()
        ).distinct()
    run_in_parallel(
        spark,
        [
            lambda: labelled_plans.upsert(
                with_outcomes(affected_plans, reports.read())
            ),
            lambda: orphan_reports.replace(
                find_orphan_reports(reports_to_match, plans)
            ),
        ],
    )
    return labelled_plans.read().select(
        "plan_id", "status", "reports", "report_id", *LABELS
    )


def forest_leaf_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the recorded flights to the stored forests' class counts, keeping their splits, and return the leaves.

    The forests are written as a new ``stored_trees`` table in the ``refreshed`` folder. Internal nodes are
    updated too, so that every node's counts remain the sums of its children's.
    """
    trees = read_table(spark, data_dir, "stored_trees")
    flights = read_table(spark, data_dir, "flights")
    node_counts = count_flights_per_node(
        trees, flights, {name: task.label for name, task in TASKS.items()}
    )
    refreshed = checkpoint(
        node_counts.withColumns(
            {
                f"count_{label}": F.col(f"count_{label}") + F.col(f"new_{label}")
                for label in (0, 1)
            }
        )
    )
    path = (
        resolve_output_folder(spark, output_dir, "forest_leaf_refresh")
        + "/refreshed/stored_trees.parquet"
    )
    replace_parquet(refreshed.select(*trees.columns), path)
    label_1_fraction = F.col("count_1") / (F.col("count_0") + F.col("count_1"))
    leaves = refreshed.filter(F.col("kind") == "leaf")
    return leaves.select(
        "task", "tree", "node", "new_0", "new_1", label_1_fraction.alias("share")
    )


def _find_new_or_relabelled_forecasts(
    source: DataFrame, target: DataFrame
) -> DataFrame:
    """Return ``source`` forecasts that are missing from ``target``, or are labelled and differ in label or action."""
    source_values = F.struct("own.label", "own.action")
    target_values = F.struct("copy.label", "copy.action")
    is_up_to_date = (F.col("own.forecast_id") == F.col("copy.forecast_id")) & (
        F.col("own.label").isNull() | (source_values == target_values)
    )
    return source.alias("own").join(target.alias("copy"), is_up_to_date, "left_anti")
