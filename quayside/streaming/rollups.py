"""Incremental aggregates over the order stream that stay exact under late and duplicate messages."""

from abc import abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, window

from quayside.functions.measures import safe_ratio, shipping_delay
from quayside.functions.parsing import parse_timestamp
from quayside.jobs import job
from quayside.operators.joins import lookup_join
from quayside.storage.lake import Lake
from quayside.streaming.consumer import Consumer
from quayside.streaming.current_state import merge_first_messages
from quayside.streaming.topics import Topic, resolve_order_topic

MIN_ORDERS_FOR_ALERT = 5


class OrderRollup(Consumer):
    """Aggregates the first message of each order by ``keys``, into ``sums`` and ``extremes``.

    New orders in a micro-batch are added to the stored totals of their groups. Occasionally a batch contains an
    earlier message with different values for an existing order. Subtracting the old values would leave permanent
    rounding errors, so the affected groups are recomputed from their stored members instead.
    """

    fields: ClassVar[tuple[str, ...]]
    keys: ClassVar[tuple[str, ...]]
    sums: ClassVar[tuple[str, ...]]
    extremes: ClassVar[Mapping[str, Callable[[str], Column]]] = {}

    def __init__(self, lake: Lake, topic: Topic):
        super().__init__(lake, topic)
        self.orders = self.keyed_table("orders", ["order_id"])
        self.members = self.keyed_table("members", [*self.keys, "order_id"])
        self.totals = self.keyed_table("totals", self.keys)

    @abstractmethod
    def contributions(self, orders: DataFrame) -> DataFrame:
        """Return one row per order and group it belongs to, with the grouping keys and each measure's value."""

    def process(self, messages: DataFrame, batch_id: int) -> None:
        upserts = merge_first_messages(
            self.orders, messages, batch_id, ("order_date_dateorders", *self.fields)
        )
        changes = self.members.append(
            batch_id, self._changed_members(upserts, batch_id)
        )
        partials = changes.select(*self.keys, "values.*")
        if self.totals.has_increments(before=batch_id):
            partials = partials.unionByName(
                self.totals.lookup(
                    partials.select(*self.keys).distinct(), before=batch_id
                )
            )
            stale_groups = changes.filter("replaces").select(*self.keys).distinct()
            if not stale_groups.isEmpty():
                members = self.members.lookup(
                    stale_groups, before=batch_id + 1, on=self.keys
                )
                valid_partials = lookup_join(
                    partials, stale_groups, self.keys, "left_anti", match_nulls=True
                )
                partials = valid_partials.unionByName(
                    members.select(*self.keys, "values.*")
                )
        sums = (F.sum(name).alias(name) for name in self.sums)
        extremes = (
            agg_func(name).alias(name) for name, agg_func in self.extremes.items()
        )
        self.totals.append(batch_id, partials.groupBy(*self.keys).agg(*sums, *extremes))

    def result(self) -> DataFrame:
        return self.totals.read().filter(col("order_count") > 0)

    def _memberships(self, orders: DataFrame, struct_name: str) -> DataFrame:
        order_date = parse_timestamp(col("order_date_dateorders"))
        contributions = self.contributions(
            orders.withColumns({"order_date": order_date, "order_count": lit(1)})
        )
        return contributions.select(
            *self.members.keys, struct(*self.sums, *self.extremes).alias(struct_name)
        )

    def _changed_members(self, upserts: DataFrame, batch_id: int) -> DataFrame:
        """Return the group memberships changed by the upserted orders.

        ``values`` holds the new measures, or null if the order left the group. ``replaces`` is true if the order
        already had values in that group.
        """
        new_members = self._memberships(upserts, "values")
        if not self.orders.has_increments(before=batch_id):
            return new_members.withColumn("replaces", lit(False))
        old_members = self._memberships(
            self.orders.lookup(upserts, before=batch_id), "old"
        )
        grouped = new_members.unionByName(
            old_members, allowMissingColumns=True
        ).groupBy(*self.members.keys)
        changes = grouped.agg(
            F.max("values").alias("values"), F.max("old").alias("old")
        ).filter("NOT (values <=> old)")
        return changes.select(
            *self.members.keys, "values", col("old").isNotNull().alias("replaces")
        )


def _assign_windows(
    orders: DataFrame, duration: str, slide: str | None = None
) -> DataFrame:
    return orders.withColumn(
        "window_start", window("order_date", duration, slide)["start"]
    )


class SalesWindows(OrderRollup):
    """Sales per region in 15-minute tumbling windows on order time."""

    name = "sales_windows"
    fields = ("order_region", "sales")
    keys = ("window_start", "order_region")
    sums = ("order_count", "sales_total")
    extremes = {"max_sales": F.max}

    def contributions(self, orders: DataFrame) -> DataFrame:
        sales = col("sales")
        return _assign_windows(orders, "15 minutes").withColumns(
            {"sales_total": sales, "max_sales": sales}
        )


class DelayAlerts(OrderRollup):
    """Shipping delays per country in 7-day windows with a 1-day slide."""

    name = "delay_alerts"
    fields = ("order_country", "days_for_shipping_real", "days_for_shipment_scheduled")
    keys = ("window_start", "order_country")
    sums = ("order_count", "delayed_orders", "delay_days")

    def contributions(self, orders: DataFrame) -> DataFrame:
        delay = shipping_delay("days_for_shipping_real", "days_for_shipment_scheduled")
        order_delays = orders.filter(delay.isNotNull()).withColumns(
            {
                "delayed_orders": (delay > 0).cast("long"),
                "delay_days": delay.cast("double"),
            }
        )
        return _assign_windows(order_delays, "7 days", "1 day")

    def result(self) -> DataFrame:
        order_count = col("order_count")
        delayed_count = col("delayed_orders")
        mean_delay = safe_ratio("delay_days", order_count).alias("avg_delay_days")
        alert = (
            (order_count >= MIN_ORDERS_FOR_ALERT) & (delayed_count * 2 > order_count)
        ).alias("alert")
        return (
            super()
            .result()
            .select(*self.keys, order_count, delayed_count, mean_delay, alert)
        )


class CustomerTotals(OrderRollup):
    """Order count, sales and first and last order dates per customer."""

    name = "customer_totals"
    fields = ("order_customer_id", "sales")
    keys = ("customer_id",)
    sums = ("order_count", "sales_total", "valued_orders")
    extremes = {"first_order_date": F.min, "last_order_date": F.max}

    def contributions(self, orders: DataFrame) -> DataFrame:
        return orders.dropna(subset="order_customer_id").withColumns(
            {
                "customer_id": col("order_customer_id"),
                "sales_total": col("sales"),
                "valued_orders": col("sales").isNotNull().cast("long"),
                "first_order_date": col("order_date"),
                "last_order_date": col("order_date"),
            }
        )

    def result(self) -> DataFrame:
        totals = super().result()
        return totals.select(
            "customer_id",
            col("order_count").alias("total_orders"),
            when(col("valued_orders") > 0, col("sales_total")).alias("sales_total"),
            safe_ratio("sales_total", "valued_orders").alias("avg_order_value"),
            "first_order_date",
            "last_order_date",
        )


@job
def stream_sales_windows(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Incrementally aggregate sales per region in 15-minute event-time windows, including late-arriving orders."""
    return SalesWindows(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).catch_up()


@job
def stream_delay_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Monitor shipping delays per country in 7-day sliding windows, and flag those where most orders are delayed."""
    return DelayAlerts(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).catch_up()


@job
def stream_customer_totals(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Incrementally update each customer's order count and sales from the order stream."""
    return CustomerTotals(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).catch_up()
