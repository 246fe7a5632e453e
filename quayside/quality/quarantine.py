"""Quarantine invalid rows or daily files instead of failing the whole run."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit

from quayside.functions.dates import month_start
from quayside.jobs import job
from quayside.operators.joins import lookup_join
from quayside.quality.rules import Rule, flag_violations
from quayside.quality.suites import ORDER_RULES, SUITES
from quayside.session import map_in_parallel, run_in_parallel
from quayside.sources.tables import Feed, read_feeds, read_order_lines
from quayside.storage.lake import Lake
from quayside.storage.scratch import cached


def quarantine_rows(
    lake: Lake, table: str, df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Write rows that pass every rule to ``clean/`` and the rest to ``quarantine/``. Return the quarantined rows."""
    is_clean = col("broken_rules").isNull()
    with cached(flag_violations(df, rules)) as flagged_df:
        _, quarantined_df = run_in_parallel(
            lake.spark,
            lambda: lake.replace(
                f"clean/{table}", flagged_df.filter(is_clean).drop("broken_rules")
            ),
            lambda: lake.replace(f"quarantine/{table}", flagged_df.filter(~is_clean)),
        )
    return quarantined_df


@job
def quality_quarantine(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split every feed into clean and quarantined rows, and list the quarantined records with reasons."""
    lake = Lake(spark, target_dir)
    tables = read_feeds(spark, source_dir)

    def quarantine_feed(feed: Feed) -> DataFrame:
        return (
            quarantine_rows(lake, feed.table, tables[feed], SUITES[feed])
            .groupBy(
                col(feed.position).cast("string").alias("record_ref"), "broken_rules"
            )
            .agg(count("*").alias("copies"))
            .select(
                lit(feed.name).alias("suite"), "record_ref", "copies", "broken_rules"
            )
        )

    return reduce(
        DataFrame.union, map_in_parallel(spark, quarantine_feed, tables).values()
    )


def check_files(lines_df: DataFrame) -> DataFrame:
    """Count violations of each order rule per daily file, and set ``passed`` for files with none."""
    violation_counts = [
        count_if(rule.is_broken()).alias(name) for name, rule in ORDER_RULES.items()
    ]
    counts_df = lines_df.groupBy("file_date").agg(
        count("*").alias("row_count"), *violation_counts
    )
    return counts_df.withColumn("passed", greatest(*ORDER_RULES) == 0)


@job
def gated_file_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the daily order files that pass validation into bronze, and quarantine failing files in full.

    Each file maps to one partition, so reloading it overwrites that partition. If its validation result has
    changed, its stale partition in the other table is cleared after the write.
    """
    lake = Lake(spark, target_dir)
    lines_df = read_order_lines(spark, source_dir)
    checks_df = lake.replace("reports/order_file_checks", check_files(lines_df))
    partition_cols = ["file_month", "file_date"]

    def write_partitions(table: str, passed: bool) -> DataFrame:
        matched_df = lookup_join(
            lines_df,
            checks_df.filter(col("passed") == passed),
            ["file_date"],
            "left_semi",
        )
        return lake.replace_partitions(
            table,
            matched_df.withColumn("file_month", month_start("file_date")),
            partition_cols,
        )

    def clear_stale_partitions(
        table: str, table_df: DataFrame, passed: bool
    ) -> DataFrame:
        excluded_files_df = checks_df.filter(col("passed") != passed)
        stale_partitions = (
            table_df.select(partition_cols)
            .distinct()
            .join(excluded_files_df, "file_date", "left_semi")
            .collect()
        )
        map_in_parallel(
            spark,
            lambda row: lake.empty_partition(
                table, table_df, {c: row[c] for c in partition_cols}
            ),
            stale_partitions,
        )
        return lake.read(table) if stale_partitions else table_df

    routes = {"bronze/order_files": True, "quarantine/order_files": False}
    table_dfs = map_in_parallel(
        spark, lambda table: write_partitions(table, routes[table]), routes
    )
    bronze_df, _ = map_in_parallel(
        spark,
        lambda table: clear_stale_partitions(table, table_dfs[table], routes[table]),
        routes,
    ).values()
    load_counts_df = bronze_df.groupBy("file_date").agg(count("*").alias("rows_loaded"))
    return checks_df.join(load_counts_df, "file_date", "left").fillna(
        {"rows_loaded": 0}
    )
