"""Match plans to their latest reports using Spark's keyed state, so batch cost scales with the keys updated."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gatecast.flights import LABELS
from gatecast.functions.classes import is_binary

# Salt factor: each plan is replicated this many times to spread the join for a hot key across several tasks.
PLAN_COPIES = 4

# Adjacent plan IDs share one state entry, which bounds the entry's size and avoids a Python call per plan.
_BLOCK_BITS = 8
_NO_LABEL, _NO_TIME = -1, -(2**63)
_SORT_COLUMNS = ["plan_id", "time", "report_id"]
_REPORT_COLUMNS = [*_SORT_COLUMNS, *LABELS]
_OLD_LABELS = [f"old_{label}" for label in LABELS]


def stream_outcome_changes(
    plans: DataFrame, reports: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Emit a plan's columns with its ``old`` and ``new`` labels whenever it receives a newer report.

    Either side may arrive arbitrarily late, so there is no watermark. Duplicate and stale reports are ignored,
    as are joined rows that fail ``condition``. A label is null before the first report, after a withdrawal,
    and when it is neither 0 nor 1.
    """
    replicated_plans = plans.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(PLAN_COPIES - 1)))
    )
    salted_reports = reports.withColumn(
        "salt", F.pmod(F.hash("report_id"), F.lit(PLAN_COPIES))
    )
    joined_df = salted_reports.join(replicated_plans, ["plan_id", "salt"]).where(
        F.lit(True) if condition is None else condition
    )
    epoch_micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "reported_at"
    )
    # pandas converts integer columns with nulls to floats, so pass it only non-null columns.
    encoded_df = joined_df.select(
        "plan_id",
        F.coalesce(epoch_micros, F.lit(_NO_TIME)).alias("time"),
        "report_id",
        *map(_valid_label, LABELS),
        F.to_json(F.struct(*plans.columns)).alias("plan"),
    )
    deduplicated_df = encoded_df.mapInPandas(
        lambda batches: map(_keep_latest_reports, batches), encoded_df.schema
    )
    changes = (
        deduplicated_df.withColumn("block", F.shiftright("plan_id", _BLOCK_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            _update_report_state,
            outputStructType=", ".join(
                ["plan string", *(f"{name} int" for name in (*LABELS, *_OLD_LABELS))]
            ),
            stateStructType="latest binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )

    def build_label_struct(columns: list[str]) -> Column:
        return F.struct(
            *(
                F.nullif(column, F.lit(_NO_LABEL)).alias(name)
                for column, name in zip(columns, LABELS)
            )
        )

    plan_columns = F.inline(F.array(F.from_json("plan", plans.schema)))
    return changes.select(
        plan_columns,
        build_label_struct(_OLD_LABELS).alias("old"),
        build_label_struct(list(LABELS)).alias("new"),
    )


def _valid_label(name: str) -> Column:
    return (
        F.when(~F.col("withdrawn") & is_binary(name), F.col(name))
        .otherwise(_NO_LABEL)
        .alias(name)
    )


def _keep_latest_reports(reports: pd.DataFrame) -> pd.DataFrame:
    """Return the latest report for each plan, keeping the last occurrence of any duplicates."""
    return reports.sort_values(_SORT_COLUMNS).drop_duplicates("plan_id", keep="last")


def _update_report_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge incoming reports into a block's state and yield those that became the latest for their plan."""
    stored = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
        -1, len(_REPORT_COLUMNS)
    )
    previous = pd.DataFrame(stored, columns=_REPORT_COLUMNS)
    latest = _keep_latest_reports(
        pd.concat([*map(_keep_latest_reports, batches), previous])
    )
    state.update((latest[_REPORT_COLUMNS].to_numpy(np.int64).tobytes(),))
    changed = latest.dropna(subset="plan")
    superseded = previous.set_index("plan_id").reindex(
        changed.plan_id, fill_value=_NO_LABEL
    )
    yield changed[["plan", *LABELS]].assign(
        **{f"old_{label}": superseded[label].to_numpy() for label in LABELS}
    )
