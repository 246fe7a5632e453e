"""Primary key and referential integrity tests for the published models."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from quayside.defaults import RUN_AT
from quayside.jobs import job
from quayside.models.marts import build_star_schema
from quayside.quality.rules import ExistsIn, NotNull, Unique, evaluate
from quayside.storage.lake import Lake


def check_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Test the staging views and marts, keyed by model name, and report the failing row count per test."""

    def exists_in(column: str, model: str, key: str) -> ExistsIn:
        return ExistsIn(column, models[model].select(key))

    tests = {
        "dim_customers": [Unique("customer_id"), NotNull("customer_id")],
        "dim_products": [Unique("product_id"), NotNull("product_id")],
        "dim_stores": [NotNull("store_id")],
        "fct_orders": [
            Unique("order_id"),
            NotNull("order_id"),
            exists_in("order_date", "dim_dates", "date_id"),
        ],
        "fct_returns": [exists_in("order_id", "stg_orders", "order_id")],
        "stg_customer_complaints": [
            exists_in("customer_id", "dim_customers", "customer_id")
        ],
    }
    prepared_models = {
        **models,
        "fct_orders": models["fct_orders"].withColumn(
            "order_date", to_date("order_date")
        ),
    }
    reports = (
        evaluate(prepared_models[model], rules).select(lit(model), "*")
        for model, rules in tests.items()
    )
    return reduce(DataFrame.union, reports).toDF(
        "model", "column_name", "test", "row_count", "failing_rows", "success"
    )


@job
def model_tests(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Build the star schema and report duplicate keys, null keys and orphaned foreign keys."""
    return check_models(build_star_schema(Lake(spark, target_dir), source_dir, run_at))
