"""Extract tables for the business dashboards, refreshed from the star schema after a run."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from quayside.analytics.complaints import summarize_monthly_resolution
from quayside.analytics.returns import compute_weekly_return_rates
from quayside.analytics.sales import (
    compute_country_coverage,
    daily_sales,
    rank_region_performance,
)
from quayside.analytics.shipping import summarize_country_delays
from quayside.defaults import RUN_AT
from quayside.jobs import job
from quayside.models.marts import build_star_schema, read_marts
from quayside.models.silver import read_silver
from quayside.models.staging import stage_complaints
from quayside.operators.joins import lookup_join
from quayside.session import map_in_parallel
from quayside.sources.tables import COMPLAINTS
from quayside.storage.lake import Lake
from quayside.storage.scratch import materialize


@dataclass(frozen=True)
class Dashboard:
    """A dashboard extract's optional period and segment dimensions, and its headline metric columns."""

    period: str | None
    segment: str | None
    headlines: tuple[str, ...]


DASHBOARDS = {
    "sales": Dashboard(
        "order_day",
        None,
        ("order_count", "sales_usd", "sales_gbp", "sales_eur", "sales_usd_7d"),
    ),
    "regions": Dashboard(
        "week_start", "order_region", ("week_sales", "performance", "weakest_rank")
    ),
    "deliveries": Dashboard(
        "month_start",
        "order_country",
        ("delayed_share", "avg_delay_days", "on_time_share"),
    ),
    "returns": Dashboard(
        "week_start", None, ("return_count", "refund_total", "return_rate")
    ),
    "complaints": Dashboard(
        "month_start", "complaint_type", ("complaint_count", "resolved_share")
    ),
    "stores": Dashboard(None, "country", ("store_count", "sales_per_store")),
}


def _deduplicate_orders(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per order with its shipping delay. ``fct_orders`` repeats an order for each customer profile."""
    orders_df = models["fct_orders"].select(
        "order_id",
        "customer_id",
        to_date("order_date").alias("order_day"),
        "order_region",
        "order_country",
        "delivery_status",
        "sales",
        "order_value_usd",
        "order_value_gbp",
        "order_value_eur",
    )
    delays_df = models["fct_shipping_performance"].select(
        "order_id", "shipping_delay_days"
    )
    return lookup_join(orders_df.distinct(), delays_df, ["order_id"], match_nulls=True)


def publish_extracts(
    lake: Lake, models: Mapping[str, DataFrame], run_at: datetime
) -> dict[str, DataFrame]:
    """Overwrite one table per dashboard under ``dashboards/`` and return the written tables."""
    orders_df = materialize(_deduplicate_orders(models))
    complaints_df = models["stg_customer_complaints"].withColumnRenamed(
        "complaint_date", "complaint_day"
    )
    builders = {
        "sales": lambda: daily_sales(orders_df),
        "regions": lambda: rank_region_performance(orders_df),
        "deliveries": lambda: summarize_country_delays(orders_df),
        "returns": lambda: compute_weekly_return_rates(
            orders_df, models["fct_returns"]
        ),
        "complaints": lambda: summarize_monthly_resolution(
            complaints_df, run_at.date()
        ),
        "stores": lambda: compute_country_coverage(orders_df, models["dim_stores"]),
    }
    return map_in_parallel(
        lake.spark,
        lambda name: lake.replace(f"dashboards/{name}", builders[name]()),
        DASHBOARDS,
    )


def build_headline_metrics(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the extracts' headline metrics into ``(dashboard, period_start, segment, metric, value)`` rows."""

    def unpivot_metrics(name: str, dashboard: Dashboard) -> DataFrame:
        id_cols = {
            "dashboard": lit(name),
            "period_start": (
                col(dashboard.period) if dashboard.period else lit(None).cast("date")
            ),
            "segment": (
                col(dashboard.segment)
                if dashboard.segment
                else lit(None).cast("string")
            ),
        }
        metrics = {metric: col(metric).cast("double") for metric in dashboard.headlines}
        return (
            extracts[name]
            .withColumns(id_cols | metrics)
            .unpivot(list(id_cols), list(metrics), "metric", "value")
        )

    return reduce(
        DataFrame.union,
        (unpivot_metrics(name, dashboard) for name, dashboard in DASHBOARDS.items()),
    )


@job
def refresh_dashboards(
    spark: SparkSession, target_dir: str, run_at: datetime
) -> DataFrame:
    """Refresh the dashboard tables from the existing star schema in the lake."""
    lake = Lake(spark, target_dir)
    models = {
        **read_marts(lake),
        "stg_customer_complaints": stage_complaints(read_silver(lake, COMPLAINTS)),
    }
    return build_headline_metrics(publish_extracts(lake, models, run_at))


@job
def dashboard_extracts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Build the star schema, refresh the six dashboard tables from it, and return their headline metrics."""
    lake = Lake(spark, target_dir)
    return build_headline_metrics(
        publish_extracts(lake, build_star_schema(lake, source_dir, run_at), run_at)
    )
