"""Incremental Parquet tables with exactly-once writes for batch runs and micro-batches.

Each increment is written to one directory and becomes visible only once a commit record references it. Interrupted
writes are therefore never read, and replayed writes are skipped. Only one job may write to a table at a time.

Tiered compaction merges eight directories of one tier into one directory of the next. A row is thus rewritten once
per eightfold growth of the table, and readers open a few dozen directories at most. Directory slots are reused in
rotation: a compacted directory stays readable for at least seven more increments before it is overwritten.
The layout is::

    tier-<t>/<slot>/          rows from 8^t consecutive increments
    days/day=<d>/copy=<c>/    one daily partition, for tables compacted by day
    _commits/                 the latest two commit records
"""

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quayside.operators.dedup import keep_last
from quayside.operators.joins import lookup_join
from quayside.storage import files
from quayside.storage.scratch import materialized

INCREMENT = "increment"
FAN_IN = 8


class MissingTableError(FileNotFoundError):
    """Raised when a required table has never been written."""


def to_increment_number(run_at: datetime) -> int:
    """Convert a batch run's timestamp to an increment number in ``YYYYMMDDHHMMSS`` format."""
    return int(f"{run_at:%Y%m%d%H%M%S}")


def build_range_filter(probe_df: DataFrame, column: str) -> Column:
    """Build a predicate that matches nulls and the min/max range of ``column`` in ``probe_df``.

    Predicate pushdown then lets a scan skip files whose IDs or dates are older than the current batch.
    """
    # Collect the bounds as strings to avoid time zone conversion.
    bounds = probe_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    low, high = (lit(bound).cast(probe_df.schema[column].dataType) for bound in bounds)
    return col(column).between(low, high) | col(column).isNull()


class _IncrementFolder(NamedTuple):
    """A directory with rows from increments ``first`` through ``last``. ``tier`` is None for daily partitions."""

    name: str
    tier: int | None
    first: int
    last: int


class _Commit(NamedTuple):
    """A table snapshot. ``span`` holds the first and last increment numbers; ``turns`` counts writes per tier."""

    serial: int
    span: list[int]
    schema: dict
    turns: list[int]
    folders: list[_IncrementFolder]


class AppendTable:
    """An append-only table, read as the union of all its increments."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def has_increments(self, before: int | None = None) -> bool:
        """Return whether any increment is committed, considering only those earlier than ``before`` if given."""
        span = self._latest().span
        return bool(span) and (before is None or span[0] < before)

    def last_increment(self) -> int:
        """Return the latest increment number, or -1 if nothing has been committed."""
        return max(self._latest().span, default=-1)

    def append(self, number: int, df: DataFrame) -> DataFrame:
        """Commit ``df`` as increment ``number`` and return the stored increment.

        The write is skipped if the table has already reached ``number``.
        """
        commit = self._latest()
        if number > max(commit.span, default=-1):
            increment_df = df.withColumn(INCREMENT, lit(number).cast("long"))
            span = [min(commit.span, default=number), number]
            commit = self._merge_tiers(commit)._replace(
                span=span, schema=increment_df.schema.jsonValue()
            )
            commit = self._write(commit, increment_df, 0, number, number)
        elif not self._holding(commit, number, number + 1):
            raise ValueError(
                f"{self.path} is at increment {commit.span[1]}; {number} comes too late"
            )
        return self._scan(commit, number, number + 1).drop(INCREMENT)

    def append_next(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` with the next increment number, for writers that have no batch ID of their own."""
        return self.append(self.last_increment() + 1, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to ``before``, which must be the latest or a future increment."""
        return self.read_increments(before=before).drop(INCREMENT)

    def read_increments(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the increments in the range ``[since, before)``, including the ``increment`` column."""
        return self._scan(self._latest(), since, before)

    def read_with_files(self) -> DataFrame:
        """Read the stored rows with the ``file_path`` and ``file_size`` of each row's data file."""
        return (
            self.read_increments()
            .select("*", "_metadata.file_path", "_metadata.file_size")
            .drop(INCREMENT)
        )

    def read_uncompacted(self) -> DataFrame:
        """Read the rows that have not yet been compacted into daily partitions."""
        commit = self._latest()
        return self._open(
            commit, [folder for folder in commit.folders if folder.tier is not None]
        )

    def compact_days(
        self,
        date_col: str,
        days: Collection[date],
        layout_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact pending rows into daily partitions. ``days`` must exactly match their distinct ``date_col`` values.

        Other partitions are untouched. Each partition alternates between two copies, so an interrupted write
        leaves the active copy intact.
        """
        commit = self._latest()
        active = {
            folder.name.rpartition("/")[0]: folder
            for folder in commit.folders
            if folder.tier is None
        }
        replaced = {
            day: active.pop(f"days/day={day}")
            for day in days
            if f"days/day={day}" in active
        }
        copy_1_days = [
            day for day, folder in replaced.items() if folder.name.endswith("=0")
        ]
        input_folders = [
            folder for folder in commit.folders if folder.tier is not None
        ] + list(replaced.values())
        partition_cols = {
            "day": col(date_col),
            "copy": col(date_col).isin(copy_1_days).cast("int"),
        }
        writer = (
            layout_fn(self._open(commit, input_folders))
            .withColumns(partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.path}/days", mode="overwrite"
        )
        span = min(folder.first for folder in input_folders), commit.span[1]
        new_folders = (
            _IncrementFolder(
                f"days/day={day}/copy={int(day in copy_1_days)}", None, *span
            )
            for day in days
        )
        self._commit(commit._replace(folders=[*active.values(), *new_folders]))

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _merge_tiers(self, commit: _Commit) -> _Commit:
        tier = 0
        while (
            len(inputs := [folder for folder in commit.folders if folder.tier == tier])
            >= FAN_IN
        ):
            base = commit._replace(
                folders=[folder for folder in commit.folders if folder.tier != tier]
            )
            tier += 1
            commit = self._write(
                base,
                self._merged(self._open(commit, inputs)),
                tier,
                inputs[0].first,
                inputs[-1].last,
            )
        return commit

    def _write(
        self, commit: _Commit, df: DataFrame, tier: int, first: int, last: int
    ) -> _Commit:
        write_counts = commit.turns + [0] * (tier + 1 - len(commit.turns))
        folder = _IncrementFolder(
            f"tier-{tier}/{write_counts[tier] % (2 * FAN_IN)}", tier, first, last
        )
        write_counts[tier] += 1
        df.write.parquet(f"{self.path}/{folder.name}", mode="overwrite")
        return self._commit(
            commit._replace(turns=write_counts, folders=[*commit.folders, folder])
        )

    def _commit(self, commit: _Commit) -> _Commit:
        commit = commit._replace(serial=commit.serial + 1)
        files.write_marker(
            self.spark,
            f"{self.path}/_commits/{commit.serial % 2}",
            json.dumps(commit),
            replace=True,
        )
        return commit

    def _latest(self) -> _Commit:
        commits = [_Commit(0, [], {}, [], [])]
        for name in files.list_names(self.spark, f"{self.path}/_commits"):
            # Treat a record truncated by an interrupted write as uncommitted.
            with suppress(json.JSONDecodeError):
                *fields, folders = json.loads(
                    files.read_marker(self.spark, f"{self.path}/_commits/{name}")
                )
                commits.append(
                    _Commit(*fields, [_IncrementFolder(*folder) for folder in folders])
                )
        return max(commits)

    @staticmethod
    def _holding(
        commit: _Commit, since: int, before: int | None
    ) -> list[_IncrementFolder]:
        return [
            entry
            for entry in commit.folders
            if entry.last >= since and (before is None or entry.first < before)
        ]

    def _open(self, commit: _Commit, folders: Sequence[_IncrementFolder]) -> DataFrame:
        if not commit.span:
            raise MissingTableError(f"Nothing has been committed to {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(*(f"{self.path}/{folder.name}" for folder in folders))

    def _scan(self, commit: _Commit, since: int, before: int | None) -> DataFrame:
        folders = self._holding(commit, since, before)
        df = self._open(commit, folders)
        if any(folder.first < since for folder in folders):
            df = df.filter(col(INCREMENT) >= since)
        if before is not None and any(folder.last >= before for folder in folders):
            df = df.filter(col(INCREMENT) < before)
        return df


class KeyedTable(AppendTable):
    """A merge-on-read table: increments store changed rows, and reads return the latest row per key.

    Set ``clustered`` when the keys in a batch fall in a narrow range, as order IDs and dates do, so that it is worth
    computing that range to skip the files outside it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        clustered: bool = True,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.clustered = clustered

    def read(self, before: int | None = None) -> DataFrame:
        return self._newest(before, lambda df: df)

    def as_sql(self) -> str:
        """Return the SQL equivalent of :meth:`read` for a catalog view. Replace the view after each increment."""
        commit = self._latest()
        paths = (
            f"{self.path}/{folder.name}".replace("`", "``") for folder in commit.folders
        )
        union = " UNION ALL ".join(f"SELECT * FROM parquet.`{path}`" for path in paths)
        row_num = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {INCREMENT} DESC)"
        return f"SELECT * EXCEPT ({INCREMENT}, _age) FROM (SELECT *, {row_num} AS _age FROM ({union})) WHERE _age = 1"

    def lookup(
        self, probe_df: DataFrame, before: int, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest rows prior to increment ``before`` that match ``probe_df`` on the join keys.

        ``on`` defaults to the table's keys. The scan is filtered to matching keys before deduplication, and
        ``probe_df`` should have few duplicates per key. If there are no earlier increments, the result is
        an empty DataFrame with the schema of ``probe_df``.
        """
        if not self.has_increments(before):
            return probe_df.limit(0)
        on = list(on or self.keys)
        in_range = build_range_filter(probe_df, on[0]) if self.clustered else lit(True)
        keys_df = probe_df.select(*on)
        return self._newest(
            before,
            lambda df: lookup_join(
                df.filter(in_range), keys_df, on, "left_semi", match_nulls=True
            ),
        )

    def merge(
        self,
        number: int,
        df: DataFrame,
        resolve_fn: Callable[[DataFrame, DataFrame], DataFrame],
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Upsert the result of applying ``resolve_fn`` to ``df`` and the matching rows; return the stored increment.

        The first increment is written without calling ``resolve_fn``. An already committed increment is not rewritten.
        """
        if not 0 <= self.last_increment() < number:
            return self.append(number, df)
        with materialized(df) as batch_df:
            return self.append(
                number, resolve_fn(batch_df, self.lookup(batch_df, number, on))
            )

    def fold(
        self, number: int, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate ``df`` with the existing rows for the same keys, and upsert the result.

        ``agg_fn`` must reduce rows with the table's schema to one per key, regardless of row order.
        """
        return self.merge(
            number,
            agg_fn(df),
            lambda batch_df, existing_df: agg_fn(batch_df.unionByName(existing_df)),
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return keep_last(df.repartitionByRange(*self.keys), self.keys, [INCREMENT])

    def _newest(
        self, before: int | None, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        commit = self._latest()
        df = filter_fn(self._scan(commit, 0, before))
        is_single_folder = len(self._holding(commit, 0, before)) == 1
        return (df if is_single_folder else keep_last(df, self.keys, [INCREMENT])).drop(
            INCREMENT
        )
