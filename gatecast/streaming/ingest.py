"""Streaming ingestion of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatecast.flights import SOURCE_SCHEMA
from gatecast.operators.bounded import collect_bounded
from gatecast.session import run_in_parallel
from gatecast.sources.csv_files import (
    FileNamer,
    base_name,
    find_empty_files,
    find_hidden_files,
    read_files,
)
from gatecast.sources.files import (
    build_file_stream_reader,
    escape_glob,
    list_committed_folders,
    read_parquet,
    replace_parquet,
)
from gatecast.streaming.job import StreamJob


class CsvIngestJob(StreamJob):
    """Appends parsed rows from new files to ``flights`` and records invalid files in ``rejected_files``.

    Each micro-batch writes its own partition in both tables. A replayed batch overwrites that partition, and
    readers see only committed partitions, so every line is loaded exactly once.
    """

    def start(
        self,
        input_path: str,
        files_per_batch: int = 1000,
        name_of: FileNamer = base_name,
    ) -> StreamingQuery:
        """Start ingesting from ``input_path``. Files must appear atomically, for example by being moved there.

        The stream is used only to discover new files. They are loaded by the batch reader, so a large file is
        split across many tasks and its header still applies to every split. Empty and hidden files never
        appear in the stream, so they are listed separately on each start.
        """
        skipped_files = find_hidden_files(self.spark, input_path, name_of).union(
            find_empty_files(self.spark, input_path, name_of)
        )
        replace_parquet(skipped_files, f"{self.folder}/rejected_files/batch=unseen")

        def load_batch(new_files: DataFrame, tag: str) -> None:
            paths = [
                escape_glob(row.path)
                for row in collect_bounded(new_files, files_per_batch, "new files")
            ]
            if paths:
                parsed = read_files(self.spark, paths, name_of)
                writes = [
                    lambda: replace_parquet(
                        parsed.flights, f"{self.folder}/flights/batch={tag}"
                    ),
                    lambda: replace_parquet(
                        parsed.rejected_files,
                        f"{self.folder}/rejected_files/batch={tag}",
                    ),
                ]
                run_in_parallel(self.spark, writes)

        file_stream = (
            build_file_stream_reader(self.spark, files_per_batch)
            .format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .load(input_path, recursiveFileLookup=True)
        )
        return self._start_batches(file_stream.select("path"), load_batch)

    def flights(self) -> DataFrame:
        """Return the rows loaded so far, with ``file_name`` and the 33 source columns."""
        return self._read("flights", f"file_name string, {SOURCE_SCHEMA}")

    def rejected_files(self) -> DataFrame:
        return self._read(
            "rejected_files", "file_name string, file_uri string, reason string"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        table_path = f"{self.folder}/{table}"
        batch_paths = [
            f"{table_path}/{name}"
            for name in list_committed_folders(self.spark, table_path)
        ]
        return read_parquet(self.spark, schema, *batch_paths)


def compute_control_totals(loaded_df: DataFrame) -> DataFrame:
    """Compute per-file control totals for reconciliation against the sender's totals."""
    return loaded_df.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled_rows"),
        F.count_if(F.col("cancelled").isNull()).alias("unlabelled_rows"),
        F.coalesce(F.sum("distance"), F.lit(0)).alias("total_distance"),
    )
