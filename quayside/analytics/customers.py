"""Customer summaries, cohort value, point-in-time attributes and identity resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    max_by,
    struct,
    when,
)

from quayside.analytics.inputs import (
    read_deduplicated_complaints,
    read_all_lines,
    read_all_orders,
    read_deduplicated_returns,
    read_orders_with_id,
)
from quayside.functions.dates import month_start, months_apart
from quayside.functions.measures import round_to_cents, sum_or_zero
from quayside.functions.text import lower_label
from quayside.jobs import job
from quayside.models.history import CUSTOMER_HISTORY
from quayside.operators.components import connected_components
from quayside.operators.joins import (
    find_hot_keys,
    interval_join,
    lookup_join,
    salted_join,
)
from quayside.sources.tables import read_order_lines
from quayside.storage.scratch import materialize


def summarize_customers(
    orders: DataFrame, returns: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Aggregate orders, late deliveries, refunds and complaints per customer. Missing metrics default to 0."""
    refunds = returns.groupBy("order_id").agg(
        count("*").alias("returns"), F.sum("refund_amount").alias("refunds")
    )
    sales_total = sum_or_zero("sales")
    refund_total = sum_or_zero("refunds").cast("double")
    order_metrics = (
        orders.join(refunds, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            max_by("customer_segment", "line_no").alias("customer_segment"),
            count("*").alias("order_count"),
            count_if(col("late_delivery_risk") == 1).alias("late_orders"),
            round_to_cents(sales_total).alias("sales_total"),
            F.sum("returns").alias("return_count"),
            round_to_cents(refund_total).alias("refund_total"),
            round_to_cents(sales_total - refund_total).alias("net_sales"),
        )
    )
    complaint_metrics = complaints.groupBy("customer_id").agg(
        count("*").alias("complaint_count"),
        count_if(~col("resolved")).alias("open_complaints"),
    )
    return (
        order_metrics.join(complaint_metrics, "customer_id", "full")
        .dropna(subset="customer_id")
        .fillna(0)
    )


def compute_cohort_value(orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative sales per customer for each monthly cohort, by months since first order."""
    customer_months = (
        orders.groupBy("customer_id", month_start("order_day").alias("month"))
        .agg(sum_or_zero("sales").alias("sales"))
        .dropna(subset=["customer_id", "month"])
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_months = customer_months.groupBy(
        "cohort_month", months_apart("month", "cohort_month").alias("months_since")
    ).agg(count("*").alias("active_customers"), F.sum("sales").alias("sales_total"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_months.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "sales_total",
        (F.sum("sales_total").over(cohort_window) / cohort_size).alias(
            "value_per_customer"
        ),
    )


def with_customer_versions(
    orders: DataFrame, history: DataFrame, hot_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each order to the customer version valid at order time and to the current version."""
    version_cols = ("valid_from", "customer_segment", "city", "country")
    versions = materialize(history.select("customer_id", "valid_to", *version_cols))
    current = versions.filter(col("valid_to").isNull()).select(
        "customer_id", struct(*version_cols).alias("now")
    )
    orders_with_history = interval_join(
        orders.select("order_id", "customer_id", "order_date"),
        versions.select(
            "customer_id", "valid_from", "valid_to", struct(*version_cols).alias("past")
        ),
        on=["customer_id"],
        at="order_date",
        start="valid_from",
        end="valid_to",
        hot=hot_keys,
    )
    as_of_version = when(
        col("order_date") >= col("now.valid_from"), col("now")
    ).otherwise(col("past"))
    return salted_join(
        orders_with_history, current, "customer_id", hot_keys, row_id=["order_id"]
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        as_of_version["valid_from"].alias("version_from"),
        as_of_version["customer_segment"].alias("segment_then"),
        as_of_version["city"].alias("city_then"),
        as_of_version["country"].alias("country_then"),
        col("now.customer_segment").alias("segment_now"),
        col("now.country").alias("country_now"),
    )


def build_account_edges(lines: DataFrame) -> DataFrame:
    """Build edges between accounts that share an email address, or a full name and zipcode.

    Each account is linked only to the lowest customer id with the same identifier, which connects the
    accounts without generating all pairs.
    """
    identity_cols = ("email", "first_name", "last_name", "zipcode")
    email, first_name, last_name, zipcode = map(lower_label, identity_cols)
    identifiers = array(
        when(email.contains("@"), array(email)),
        when(
            (first_name != "") & (last_name != "") & (zipcode != ""),
            array(first_name, last_name, zipcode),
        ),
    )
    profiles = lines.select("customer_id", *identity_cols).distinct()
    match_keys = materialize(
        profiles.select(
            "customer_id", explode(identifiers).alias("identifier")
        ).dropna()
    )
    min_customer_ids = match_keys.groupBy("identifier").agg(
        F.min("customer_id").alias("first_holder")
    )
    return lookup_join(match_keys, min_customer_ids, ["identifier"], "inner").select(
        "customer_id", "first_holder"
    )


def resolve_identities(lines: DataFrame) -> DataFrame:
    """Map each account to a ``person_id``, the lowest customer id in its connected component."""
    components = connected_components(
        build_account_edges(lines), "customer_id", "first_holder"
    ).toDF("customer_id", "person")
    orders = (
        lines.select("customer_id", "order_id").dropna(subset="customer_id").distinct()
    )
    resolved_orders = materialize(
        lookup_join(orders, components, ["customer_id"]).withColumn(
            "person", coalesce("person", "customer_id")
        )
    )
    person_metrics = resolved_orders.groupBy("person").agg(
        F.min("customer_id").alias("person_id"),
        count_distinct("customer_id").alias("account_count"),
        count_distinct("order_id").alias("person_orders"),
    )
    accounts = resolved_orders.select("customer_id", "person").distinct()
    return lookup_join(accounts, person_metrics, ["person"], "inner").drop("person")


@job
def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each customer's orders, late deliveries, refunds and complaints."""
    return summarize_customers(
        read_orders_with_id(spark, source_dir),
        read_deduplicated_returns(spark, source_dir),
        read_deduplicated_complaints(spark, source_dir),
    )


@job
def customer_cohort_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention and cumulative value for monthly cohorts of new customers."""
    return compute_cohort_value(read_all_orders(spark, source_dir))


@job
def orders_with_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each order with the customer's point-in-time and current segment and address."""
    lines = read_order_lines(spark, source_dir)
    history = CUSTOMER_HISTORY.replay_days(lines)
    hot_keys = find_hot_keys(lines, "order_customer_id")
    return with_customer_versions(read_all_orders(spark, source_dir), history, hot_keys)


@job
def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts by person, matching transitively on email or on full name and zipcode."""
    return resolve_identities(read_all_lines(spark, source_dir))
