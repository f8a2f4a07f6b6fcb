"""Maintain each flight's current labels from a feed with duplicates, corrections and withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatecast.flights import LABELS
from gatecast.operators.outcomes import REPORT_ORDER, get_latest_reports
from gatecast.sources.keyed_table import KeyedTable
from gatecast.streaming.job import StreamJob

_SCHEMA = (
    "plan_id bigint, reported_at timestamp_ntz, report_id bigint, withdrawn boolean, "
    + ", ".join(f"{label} int" for label in LABELS)
)


class OutcomeUpsertJob(StreamJob):
    """Upserts each plan's latest report into the ``outcomes`` table; a withdrawal soft-deletes the plan's row.

    The table itself resolves the latest report per key, so the query is stateless and batch cost depends only
    on the reports in the batch. A deleted row is retained as a tombstone, so that an older, late-arriving
    report cannot restore it.
    """

    def start(self, reports: DataFrame) -> StreamingQuery:
        return self._start_batches(
            reports,
            lambda batch_df, tag: self._table().upsert(
                get_latest_reports(batch_df), tag
            ),
        )

    def outcomes(self) -> DataFrame:
        return (
            self._table()
            .read()
            .filter(~F.col("withdrawn"))
            .select("plan_id", "report_id", *LABELS)
        )

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/outcomes",
            _SCHEMA,
            ["plan_id"],
            order_by=REPORT_ORDER,
        )
