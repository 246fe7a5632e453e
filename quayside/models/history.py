"""SCD Type 2 history tables for customers and products, updated incrementally on each run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from quayside.defaults import RUN_AT, RUNS
from quayside.jobs import job
from quayside.models.silver import first_records
from quayside.models.staging import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    select_business_columns,
)
from quayside.operators.dedup import keep_first
from quayside.operators.scd2 import (
    HistorySpec,
    number_versions,
    scd2_backfill,
    scd2_changes,
    build_snapshot,
)
from quayside.schemas import TIME, WHOLE
from quayside.sources.tables import ORDERS, deliveries, read_order_lines
from quayside.storage.increments import KeyedTable, to_increment_number
from quayside.storage.lake import Lake
from quayside.storage.scratch import materialized
from quayside.storage.warehouse import Warehouse


@dataclass(frozen=True)
class DimensionHistory:
    """An SCD2 dimension keyed by the first of ``columns``, with attributes taken from each key's latest order."""

    name: str
    columns: Mapping[str, DataType]
    tracked: tuple[str, ...]

    @property
    def spec(self) -> HistorySpec:
        """The SCD2 merge configuration."""
        key, *attributes = self.columns
        return HistorySpec(key, tuple(attributes), self.tracked, order_by="line_no")

    def table(self, lake: Lake) -> KeyedTable:
        """Return the keyed table that stores the versions."""
        return lake.keyed_table(
            f"history/{self.name}", [self.spec.key, "valid_from"], clustered=False
        )

    def register(self, warehouse: Warehouse) -> None:
        """Register the history table's current state as a view in the warehouse's database."""
        warehouse.register_view(self.name, self.table(warehouse.lake).as_sql())

    def update(self, lake: Lake, orders: DataFrame, run_at: datetime) -> None:
        """Merge one run's orders, writing only the versions it opens and closes. Repeating a run is a no-op."""
        snapshot = build_snapshot(
            select_business_columns(orders, **self.columns, line_no=WHOLE),
            self.spec,
            run_at,
        )
        self.table(lake).merge(
            to_increment_number(run_at),
            snapshot,
            partial(scd2_changes, spec=self.spec),
            on=[self.spec.key],
        )

    def replay_days(
        self, order_lines: DataFrame, run_hour: int = RUN_AT.hour
    ) -> DataFrame:
        """Return the versions that daily runs over each day's file would have produced."""
        orders = keep_first(order_lines, ["file_date", "order_id"], ["line_no"])
        observations = select_business_columns(
            orders, **self.columns, line_no=WHOLE, file_date=TIME
        )
        run_at = col("file_date") + lit(timedelta(hours=run_hour))
        return scd2_backfill(
            observations.withColumn("run_at", run_at), self.spec, "run_at"
        )

    def backfill(self, lake: Lake, order_lines: DataFrame) -> DataFrame:
        """Backfill the history from :meth:`replay_days` and return its versions numbered per key.

        Later runs, or a later backfill over more days, extend this history. Stored versions are never deleted, so
        a backfill raises ``ValueError`` if the history has a version that ``order_lines`` does not reproduce.
        """
        table = self.table(lake)
        if not table.has_increments():
            return number_versions(
                table.append(0, self.replay_days(order_lines)), self.spec
            )
        with materialized(self.replay_days(order_lines)) as versions:
            if (
                unmatched_key := table.read()
                .join(versions, table.keys, "left_anti")
                .select(table.keys)
                .first()
            ):
                raise ValueError(
                    f"These lines don't lead to the stored version {unmatched_key}; backfill into a new lake"
                )
            if not (changes := versions.subtract(table.read())).isEmpty():
                table.append_next(changes)
        return number_versions(table.read(), self.spec)


CUSTOMER_HISTORY = DimensionHistory(
    "customer_history",
    CUSTOMER_COLUMNS,
    ("city", "state", "country", "customer_segment"),
)
PRODUCT_HISTORY = DimensionHistory(
    "product_history", PRODUCT_COLUMNS, ("product_price", "product_status")
)
HISTORIES = (CUSTOMER_HISTORY, PRODUCT_HISTORY)


def _run_history(
    history: DimensionHistory, lake: Lake, source_dir: str, runs: Sequence[datetime]
) -> DataFrame:
    for run_at, batch in deliveries(read_order_lines(lake.spark, source_dir), runs):
        history.update(lake, first_records(ORDERS, batch), run_at)
    return history.table(lake).read()


@job
def customer_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[datetime] = RUNS,
) -> DataFrame:
    """Maintain the SCD2 history of customer addresses and segments over successive runs."""
    return _run_history(CUSTOMER_HISTORY, Lake(spark, target_dir), source_dir, runs)


@job
def product_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[datetime] = RUNS,
) -> DataFrame:
    """Maintain the SCD2 history of product prices and statuses over successive runs."""
    return _run_history(PRODUCT_HISTORY, Lake(spark, target_dir), source_dir, runs)


@job
def customer_history_backfill(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill the customer history in one job, with the versions that past daily runs would have produced."""
    versions = CUSTOMER_HISTORY.backfill(
        Lake(spark, target_dir), read_order_lines(spark, source_dir)
    )
    return versions.drop("first_name", "last_name", "email", "updated_at", "scd_id")


@job
def product_history_backfill(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Backfill the product history in one job, with the versions that past daily runs would have produced."""
    versions = PRODUCT_HISTORY.backfill(
        Lake(spark, target_dir), read_order_lines(spark, source_dir)
    )
    return versions.drop("updated_at", "scd_id")
