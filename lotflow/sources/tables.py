"""Parquet tables with atomic, idempotent writes.

Overwriting Parquet in place exposes partial data to readers and loses rows if the job fails midway.
Instead, each write goes to a new directory and becomes visible only once an empty commit marker in
`_commits` references it. Files are never modified or deleted. A table supports one writer at a time;
readers and one compaction can run concurrently with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from lotflow.operators.frames import conform_to_schema, empty_dataframe, union_by_name
from lotflow.schemas import CHANGE_COLUMN, LONG, REMOVED, TEXT, WIDE_DECIMAL, schema
from lotflow.settings import MAX_UNMERGED_WRITES
from lotflow.sources.files import create_marker, names_in, read_link, write_link

# Storage layouts of a commit: unpartitioned files, partition directories, or a link to external files.
_FLAT = "flat"
_PARTITIONED = "partitioned"
_LINK = "link"


class Step(NamedTuple):
    """Idempotency key for a unit of work, such as a micro-batch. A table commits a job's steps once, in order."""

    job: str
    number: int = 0


class _Commit(NamedTuple):
    version: int
    # For a rewrite, the last version whose rows it includes; None for an append.
    covers: int | None
    step: Step
    folder: str

    @property
    def holds_up_to(self) -> int:
        return self.version if self.covers is None else self.covers

    @property
    def layout(self) -> str:
        return self.folder.rpartition("-")[2]

    @property
    def marker(self) -> str:
        covers = "" if self.covers is None else self.covers
        return f"{self.version:010d}+{covers}+{quote(self.step.job, safe='')}+{self.step.number}+{self.folder}"

    @classmethod
    def parse(cls, marker: str) -> _Commit:
        version, covers, job, number, folder = marker.split("+")
        return cls(
            int(version),
            int(covers) if covers else None,
            Step(unquote(job), int(number)),
            folder,
        )


class Table:
    """A versioned, append-only table. Each commit increments the version; version 0 is the empty table."""

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._file_columns = columns
        self._listed: list[_Commit] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the commit log within the block to avoid repeated listings. Only for the table's single writer."""
        previous_cache, self._listed = self._listed, self._commits()
        try:
            yield
        finally:
            self._listed = previous_cache

    def version(self) -> int:
        return max((commit.version for commit in self._commits()), default=0)

    def steps(self, after: int = 0) -> list[Step]:
        """Return the named steps committed since version `after`, oldest first."""
        return [
            commit.step
            for commit in self._commits()
            if commit.step.job and commit.version > after
        ]

    def uncompacted_steps(self) -> list[Step]:
        """Return the steps whose files are in the current snapshot, and so cannot have been removed by retention."""
        return [commit.step for commit in self._live(None) if commit.step.job]

    def has(self, step: Step | None) -> bool:
        return step is not None and any(
            job == step.job and number >= step.number for job, number in self.steps()
        )

    def version_before(self, step: Step | None) -> int:
        """Return the version preceding `step` (the current one if uncommitted), so a retry reads the same input."""
        return next(
            (commit.version - 1 for commit in self._commits() if commit.step == step),
            self.version(),
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of `version`."""
        return self._scan(self._live(version))

    def appended(self, after: int, through: int, but: Sequence[Step] = ()) -> DataFrame:
        """Return the rows appended in versions (`after`, `through`], excluding the steps in `but`.

        If `after` is 0, return the full snapshot as of `through`.
        """
        if after == 0:
            return self._scan(self._live(through))
        appends = (
            commit
            for commit in self._commits()
            if commit.covers is None and commit.step not in but
        )
        return self._scan(
            [commit for commit in appends if after < commit.version <= through]
        )

    def follow(self) -> DataFrame:
        """Stream the unpartitioned writes. A write that failed just before committing appears along with its retry."""
        return self.spark.readStream.schema(self.columns).parquet(
            f"{self.path}/*-{_FLAT}"
        )

    def written_by(self, *steps: Step) -> DataFrame:
        """Return the rows written by the given steps."""
        return self._scan(
            [commit for commit in self._commits() if commit.step in steps]
        )

    def append(
        self, df: DataFrame, step: Step | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df`, unless `step` is already committed."""
        if self.has(step):
            return
        commit = self._next_commit(step, None, _PARTITIONED if partition_by else _FLAT)
        self._as_stored(df, commit.version).write.partitionBy(*partition_by).parquet(
            self._folder(commit)
        )
        self._publish(commit)

    def adopt(self, path: str, step: Step) -> None:
        """Add an external Parquet table by reference, without copying it. Its files must no longer change."""
        if self.has(step):
            return
        commit = self._next_commit(step, None, _LINK)
        write_link(self.spark, f"{self._folder(commit)}/{_LINK}", path)
        self._publish(commit)

    def rewrite(
        self,
        df: DataFrame,
        covers: int,
        partition_by: Sequence[str] = (),
        verify: bool = False,
    ) -> None:
        """Replace all data written through version `covers` with `df`.

        With `verify`, commit only if the row count and checksum of the new files match the input.
        """
        commit = self._next_commit(
            None, covers, _PARTITIONED if partition_by else _FLAT
        )
        output_df = self._as_stored(df, covers)
        # Rebalancing merges small partitions into one file and splits large ones across tasks.
        output_df.hint("rebalance", *partition_by).write.partitionBy(
            *partition_by
        ).parquet(self._folder(commit))
        if verify and _fingerprint(output_df) != _fingerprint(self._scan([commit])):
            raise RuntimeError(
                f"the rewrite of {self.path} differs from its input and was not published"
            )
        self._publish(commit)

    def compact(self, partition_by: Sequence[str] = ()) -> None:
        """Compact the current snapshot into fewer files without changing its rows."""
        version = self.version()
        self.rewrite(self.read(version), version, partition_by, verify=True)

    def superseded_paths(self) -> list[str]:
        """List the paths a retention policy may delete: superseded directories and markers, and orphaned writes.

        Each job's latest marker is retained so that its steps are still recognised as committed.
        """
        # This read order ensures that a concurrent commit is never treated as superseded.
        current_prefix = f"{self.version():010d}"
        commits = self._commits()
        live = self._live(None)
        latest_per_job = {commit.step.job: commit for commit in commits}.values()
        markers = {
            f"_commits/{commit.marker}"
            for commit in set(commits) - {*live, *latest_per_job}
        }
        folders = {
            name
            for name in names_in(self.spark, self.path)
            if name[0].isdigit() and name < current_prefix
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(markers | (folders - {commit.folder for commit in live}))
        ]

    def _as_stored(self, df: DataFrame, version: int) -> DataFrame:
        return conform_to_schema(df, self._file_columns)

    def _commits(self) -> list[_Commit]:
        return self._list_commits() if self._listed is None else self._listed

    def _list_commits(self) -> list[_Commit]:
        return [
            _Commit.parse(marker)
            for marker in sorted(names_in(self.spark, f"{self.path}/_commits"))
        ]

    def _live(self, version: int | None) -> list[_Commit]:
        """Return the commits in the snapshot at `version`: the latest applicable rewrite, if any, and later appends."""
        commits = [
            commit
            for commit in self._commits()
            if version is None or commit.holds_up_to <= version
        ]
        base = [commit for commit in commits if commit.covers is not None][-1:]
        base_version = base[0].covers if base else 0
        return base + [
            commit
            for commit in commits
            if commit.covers is None and commit.version > base_version
        ]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return empty_dataframe(self.spark, self._file_columns)
        reader = self.spark.read.schema(self._file_columns)
        flat_paths = [
            self._folder(commit) for commit in commits if commit.layout == _FLAT
        ]
        # Partition discovery requires a single root, so the remaining directories are read separately.
        roots = [
            self._folder(commit) for commit in commits if commit.layout == _PARTITIONED
        ]
        roots += [
            read_link(self.spark, f"{self._folder(c)}/{_LINK}")
            for c in commits
            if c.layout == _LINK
        ]
        dfs = [reader.parquet(root).to(self._file_columns) for root in roots]
        return union_by_name([*dfs, reader.parquet(*flat_paths)] if flat_paths else dfs)

    def _next_commit(
        self, step: Step | None, covers: int | None, layout: str
    ) -> _Commit:
        version = self.version() + 1
        return _Commit(
            version,
            covers,
            step or Step(""),
            f"{version:010d}-{uuid4().hex[:12]}-{layout}",
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _publish(self, commit: _Commit) -> None:
        if commit.covers is None and any(
            other.holds_up_to >= commit.version for other in self._list_commits()
        ):
            raise RuntimeError(
                f"another job wrote to {self.path} meanwhile; this write was not published"
            )
        create_marker(self.spark, f"{self.path}/_commits/{commit.marker}")
        if self._listed is not None:
            self._listed.append(commit)


class KeyedTable(Table):
    """A merge-on-read table with last-write-wins semantics per key, so an upsert writes only the affected rows.

    Automatic compaction partitions the data by the key columns in `partition_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, columns)
        self.key = key
        self._partition_by = partition_by
        self._file_columns = schema(columns, **{CHANGE_COLUMN: TEXT, "_version": LONG})

    def read(
        self,
        version: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key. `narrow` optionally filters keys before deduplication."""
        commits = self._live(version)
        df = self._scan(commits)
        if narrow:
            df = narrow(df)
        if len(commits) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("_version"))
            )
            df = df.withColumn("_age", version_rank).filter(col("_age") == 1)
        return df.filter(~col(CHANGE_COLUMN).eqNullSafe(REMOVED)).select(
            *self.columns.names
        )

    def upsert(self, df: DataFrame, step: Step | None = None) -> None:
        """Upsert `df`, which must have one row per key. A row with `change` set to "removed" deletes its key."""
        self.append(df, step)
        if len(self._live(None)) > MAX_UNMERGED_WRITES.value(self.spark):
            self.rewrite(
                self.read(), covers=self.version(), partition_by=self._partition_by
            )

    def _as_stored(self, df: DataFrame, version: int) -> DataFrame:
        change_type = col(CHANGE_COLUMN) if CHANGE_COLUMN in df.columns else lit(None)
        return conform_to_schema(
            df.withColumns({CHANGE_COLUMN: change_type, "_version": lit(version)}),
            self._file_columns,
        )


def _fingerprint(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum."""
    return tuple(
        df.agg(count("*"), F.sum(xxhash64(*df.columns).cast(WIDE_DECIMAL))).first()
    )
