"""A Parquet table with one row per key that supports upserts."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from counterweight.sources.folders import Folder

COMMITTED = "_COMMITTED"
SNAPSHOT = "snapshot"
CHANGES = "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a snapshot followed by change sets, each in its own versioned folder.

    An upsert writes only its input rows, and every ``max_changes`` upserts are compacted into a
    new snapshot. A version is visible only once its commit marker exists, so interrupted writes
    are ignored. Concurrent writers are not supported.

    After compaction, the instance deletes the older folders that it wrote, so a DataFrame from
    :meth:`read` is valid only until the next upsert. Folders from earlier runs are not deleted.
    """

    folder: Folder
    key: str
    max_changes: int = 16
    _written: list[Folder] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._current())

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        commits = self._current()
        self._commit(df, CHANGES if commits else SNAPSHOT)
        if len(commits) >= self.max_changes:
            self._commit(self.read(), SNAPSHOT)
            while len(self._written) > 1:
                self._written.pop(0).remove()

    def read(self) -> DataFrame:
        """Return the latest row for each key. Only the change sets are aggregated."""
        commits = self._current()
        if not commits:
            raise FileNotFoundError(f"nothing is stored in {self.folder.uri}")
        spark = self.folder.spark
        snapshot = spark.read.parquet(commits[0].uri)
        changes = [
            spark.read.schema(snapshot.schema).parquet(commit.uri)
            for commit in commits[1:]
        ]
        if not changes:
            return snapshot
        updates = changes[0] if len(changes) == 1 else self._newest(changes)
        return updates.unionByName(
            snapshot.join(updates.select(self.key), self.key, "left_anti")
        )

    def _newest(self, changes: list[DataFrame]) -> DataFrame:
        versioned_changes = [
            df.select(self.key, struct("*").alias("row"), lit(version).alias("place"))
            for version, df in enumerate(changes)
        ]
        grouped = reduce(DataFrame.unionByName, versioned_changes).groupBy(self.key)
        return grouped.agg(max_by("row", "place").alias("row")).select("row.*")

    def _current(self) -> list[Folder]:
        """Return the latest committed snapshot and the changes committed after it, oldest first."""
        commits: list[Folder] = []
        for name in reversed(self.folder.names()):
            if (self.folder / name).holds(COMMITTED):
                commits.insert(0, self.folder / name)
                if name.endswith(SNAPSHOT):
                    break
        return commits

    def _commit(self, df: DataFrame, commit_type: str) -> None:
        prefixes = [name.partition("-")[0] for name in self.folder.names()]
        next_version = 1 + max(
            (int(prefix) for prefix in prefixes if prefix.isdigit()), default=0
        )
        target = self.folder / f"{next_version:010d}-{commit_type}"
        df.write.parquet(target.uri)
        target.mark(COMMITTED)
        self._written.append(target)
