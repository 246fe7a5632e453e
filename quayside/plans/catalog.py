"""Register published tables and views in the catalog so any session can query them by name."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quayside.defaults import ARCHIVE_RUN, RUN_AT
from quayside.jobs import job
from quayside.models.catalog_views import register_staging_view
from quayside.models.history import HISTORIES
from quayside.models.marts import MARTS
from quayside.models.staging import VIEWS
from quayside.operators.literals import create_literal_df
from quayside.plans.refresh import RefreshRun
from quayside.session import map_in_parallel
from quayside.sources.origins import SourceConfig
from quayside.sources.tables import FEEDS
from quayside.storage.lake import Lake
from quayside.storage.warehouse import Warehouse

LAYERS = {
    "raw": [feed.raw_table.lower() for feed in FEEDS],
    "staging": list(VIEWS),
    "snapshots": [history.name for history in HISTORIES],
    "analytics": list(MARTS),
}


def register_lake(warehouse: Warehouse) -> None:
    """Register a refreshed lake in the catalog. Required for applications that don't share the refresh's catalog."""
    for feed in FEEDS:
        warehouse.register(feed.raw_table, f"warehouse/{feed.raw_table.lower()}")
    for name in VIEWS:
        register_staging_view(warehouse, name)
    for history in HISTORIES:
        history.register(warehouse)
    for name in MARTS:
        warehouse.register(name, f"marts/{name}")


def count_catalog_rows(spark: SparkSession, database: str) -> DataFrame:
    """Count the rows in each published table and view of a database, plus closed versions for history tables."""
    count_dfs = (
        spark.table(f"`{database}`.{name}").agg(
            lit(name).alias("object_name"),
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            (count("valid_to") if layer == "snapshots" else lit(None))
            .cast("long")
            .alias("closed_versions"),
        )
        for layer, names in LAYERS.items()
        for name in names
    )
    return reduce(DataFrame.union, count_dfs)


@job
def query(spark: SparkSession, target_dir: str, sql: str) -> DataFrame:
    """Run a Spark SQL query on a lake's raw tables, staging views, marts and history tables."""
    warehouse = Warehouse(Lake(spark, target_dir))
    query_session = spark.newSession()
    register_lake(warehouse)
    query_session.catalog.setCurrentDatabase(warehouse.database)
    return query_session.sql(sql)


@job
def catalog_publish(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[datetime] = (ARCHIVE_RUN, RUN_AT),
) -> DataFrame:
    """Refresh an archive warehouse once and a live one on every run, then count their catalog rows in a new session.

    Each run reads the order lines with a file date on or before its run date.
    """
    root_lake = Lake(spark, target_dir)
    schedule = {"archive": sorted(runs)[:1], "live": sorted(runs)}

    def publish(name: str) -> str:
        lake = Lake(spark, root_lake.path(name))
        for run_at in schedule[name]:
            RefreshRun(
                lake,
                SourceConfig(source_dir, filed_through=run_at.date()),
                run_at,
                strict=False,
            ).run()
        return Warehouse(lake).database

    databases = map_in_parallel(spark, publish, schedule)
    query_session = spark.newSession()
    counts = map_in_parallel(
        spark,
        lambda name: count_catalog_rows(query_session, databases[name]).collect(),
        schedule,
    )
    return create_literal_df(
        spark,
        (
            {"warehouse": name, **row.asDict()}
            for name, rows in counts.items()
            for row in rows
        ),
        "warehouse string, object_name string, layer string, row_count bigint, closed_versions bigint",
    )
