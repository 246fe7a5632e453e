"""Slowly changing dimensions (SCD Type 2): one row per version of a key, with validity bounded by run times."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lag,
    lead,
    lit,
    md5,
    row_number,
    struct,
    when,
)

from quayside.functions.dates import time_literal
from quayside.operators.dedup import keep_last


@dataclass(frozen=True)
class HistorySpec:
    """Column configuration for an SCD2 history table.

    A change in a ``tracked`` column creates a new version; other ``attributes`` keep the values they had when
    the version was created. Duplicate keys within a run are resolved by keeping the last row by ``order_by``.
    """

    key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    order_by: str


def _build_versions(
    df: DataFrame, spec: HistorySpec, valid_from: Column, valid_to: Column
) -> DataFrame:
    return df.select(
        spec.key,
        valid_from.alias("valid_from"),
        valid_to.cast("timestamp_ntz").alias("valid_to"),
        *spec.attributes,
        valid_from.alias("updated_at"),
        md5(concat_ws("|", valid_from.cast("string"), spec.key)).alias("scd_id"),
    )


def build_snapshot(
    source_df: DataFrame, spec: HistorySpec, run_at: datetime
) -> DataFrame:
    """Build one candidate version, valid from ``run_at``, for each non-null key in ``source_df``."""
    latest_df = keep_last(
        source_df.filter(col(spec.key).isNotNull()), [spec.key], [spec.order_by]
    )
    return _build_versions(latest_df, spec, time_literal(run_at), lit(None))


def scd2_changes(
    offered: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the new and closed versions to upsert into ``history``, given a :func:`build_snapshot` result.

    Change detection is null-safe. A current version stays open if its key is missing from the snapshot
    or if it is at least as recent as the snapshot.
    """

    def as_struct(versions_df: DataFrame, alias: str) -> DataFrame:
        return versions_df.select(
            spec.key,
            struct(*offered.columns).alias(alias),
            struct(*spec.tracked).alias(f"{alias}_state"),
        )

    current_df = as_struct(history.filter(col("valid_to").isNull()), "old")
    closed_version = col("old").withField("valid_to", col("new.valid_from"))
    has_changed = (col("new_state") != col("old_state")) & (
        col("new.valid_from") > col("old.valid_from")
    )
    changes = when(col("old").isNull(), array("new")).when(
        has_changed, array("new", closed_version)
    )
    return (
        as_struct(offered, "new")
        .join(current_df, spec.key, "left")
        .select(inline(changes))
    )


def scd2_backfill(
    source_df: DataFrame, spec: HistorySpec, run_time_col: str
) -> DataFrame:
    """Backfill the history in a single pass, equivalent to one run per distinct value of ``run_time_col``.

    Rows are first deduplicated by key and run, so no window partition has more rows than there are runs.
    """
    deduped_df = keep_last(
        source_df.filter(col(spec.key).isNotNull()),
        [spec.key, run_time_col],
        [spec.order_by],
    )
    window = Window.partitionBy(spec.key).orderBy(run_time_col)
    state = struct(*spec.tracked)
    changed_df = deduped_df.withColumn(
        "_changed", ~state.eqNullSafe(lag(state).over(window))
    ).filter("_changed")
    return _build_versions(
        changed_df, spec, col(run_time_col), lead(run_time_col).over(window)
    )


def number_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add ``version_no``, the 1-based version number within each key, after the key column."""
    version_no = row_number().over(Window.partitionBy(spec.key).orderBy("valid_from"))
    return history.select(
        spec.key,
        version_no.cast("long").alias("version_no"),
        *history.drop(spec.key).columns,
    )
