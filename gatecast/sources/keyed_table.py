"""Merge-on-read upserts on plain Parquet, stored as a folder of numbered commits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatecast.operators.ordered import get_latest_per_key
from gatecast.sources.files import list_committed_folders, read_parquet, replace_parquet


class _Commit(NamedTuple):
    """A commit that supersedes all earlier commits numbered ``first`` or higher. ``level`` is its compaction level."""

    number: int
    first: int
    level: int
    tag: str

    @classmethod
    def from_folder(cls, name: str) -> _Commit:
        *numbers, tag = name.split("-", 3)
        return cls(*map(int, numbers), unquote(tag))

    @property
    def folder(self) -> str:
        return (
            f"{self.number:010d}-{self.first}-{self.level}-{quote(self.tag, safe='')}"
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null ``key``, supporting a single writer and concurrent readers.

    Upserts are atomic: each writes only the changed rows to a new folder, which becomes visible once the write
    completes. An optional ``tag``, such as a delivery or micro-batch name, acts as an idempotency key, so
    repeating a tag is a no-op.

    For each key, the row with the highest ``order_by`` value is kept, with ties going to the latest write. When a
    level has more than ``compact_after`` commits, they are compacted into one commit at the next level. Read and
    write amplification therefore grow only logarithmically with the number of upserts.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str]
    order_by: Sequence[str] = ()
    compact_after: int = 16

    def exists(self) -> bool:
        return bool(self._commits())

    def tags(self) -> list[str]:
        """Return the commit tags, oldest first."""
        return [commit.tag for commit in self._commits() if commit.tag]

    def written_with(self, tag: str) -> DataFrame:
        """Return the rows of the commit with the given tag."""
        return self._rows_of(
            *(commit for commit in self._commits() if commit.tag == tag)
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding the commit whose tag is ``before``."""
        commits = self._commits()
        end = next(
            (index for index, commit in enumerate(commits) if commit.tag == before),
            len(commits),
        )
        return self._merge(_get_active_commits(commits[:end]))

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return them as written."""
        return self._commit(rows, tag, first=0)

    def upsert(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Insert or update ``rows``, which must have unique keys, and return them as written."""
        written = self._commit(rows, tag)
        while True:
            active_commits = _get_active_commits(self._commits())
            level_commits = [
                commit
                for commit in active_commits
                if commit.level == active_commits[-1].level
            ]
            if len(level_commits) <= self.compact_after:
                return written
            self._commit(
                self._merge(level_commits),
                first=level_commits[0].first,
                level=level_commits[0].level + 1,
            )

    def obsolete_folders(self) -> list[str]:
        """Return the commit folders no longer needed by readers or by a restarted writer.

        Deleting a folder also deletes its tag, so a retention job must wait until the tag can no longer be replayed.
        """
        commits = self._commits()
        last_tagged_index = max(
            (index for index, commit in enumerate(commits) if commit.tag),
            default=len(commits),
        )
        earlier_commits = commits[:last_tagged_index]
        return [
            self._path_of(commit)
            for commit in sorted(
                {*earlier_commits} - {*_get_active_commits(earlier_commits)}
            )
        ]

    def _commits(self) -> list[_Commit]:
        return [
            _Commit.from_folder(name)
            for name in list_committed_folders(self.spark, self.path)
        ]

    def _commit(
        self, rows: DataFrame, tag: str = "", first: int | None = None, level: int = 0
    ) -> DataFrame:
        commits = self._commits()
        for commit in commits:
            if tag and commit.tag == tag:
                return self._rows_of(commit)
        number = commits[-1].number + 1 if commits else 0
        commit = _Commit(number, number if first is None else first, level, tag)
        return replace_parquet(rows.to(self._rows_of().schema), self._path_of(commit))

    def _path_of(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _rows_of(self, *commits: _Commit) -> DataFrame:
        return read_parquet(self.spark, self.schema, *map(self._path_of, commits))

    def _merge(self, commits: list[_Commit]) -> DataFrame:
        if len(commits) < 2 or self.order_by:
            return self._winners(commits)
        # Later commits always take precedence, so the large base commit only needs an anti join on the changed keys.
        changed_keys = self._rows_of(*commits[1:]).select(*self.key)
        base = self._rows_of(commits[0])
        unchanged = base.join(changed_keys, list(self.key), "left_anti").select(
            *base.columns
        )
        return unchanged.unionByName(self._winners(commits[1:]))

    def _winners(self, commits: list[_Commit]) -> DataFrame:
        if len(commits) < 2:
            return self._rows_of(*commits)
        commit_dfs = [
            self._rows_of(commit).withColumn("_commit", F.lit(commit.number))
            for commit in commits
        ]
        latest_rows = get_latest_per_key(
            reduce(DataFrame.unionByName, commit_dfs),
            self.key,
            [*self.order_by, "_commit"],
        )
        return latest_rows.select(*self._rows_of().columns)


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded, oldest first."""
    active_commits: list[_Commit] = []
    for commit in commits:
        active_commits = [
            *(earlier for earlier in active_commits if earlier.number < commit.first),
            commit,
        ]
    return active_commits
