"""Per-feed validation suites and the quality gate that blocks a load when any of them fails."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, count_if, lit

from quayside.jobs import job
from quayside.operators.literals import create_literal_df
from quayside.quality.rules import Between, NotNull, Rule, Unique, evaluate
from quayside.sources.tables import (
    COMPLAINTS,
    ORDERS,
    RETURNS,
    STORES,
    Feed,
    read_feeds,
)

log = logging.getLogger(__name__)

# Order rules, keyed by the name of their violation count in the per-file and per-day reports.
ORDER_RULES = {
    "null_order_ids": NotNull("order_id"),
    "null_statuses": NotNull("order_status"),
    "sales_out_of_range": Between("sales", 0, 1_000_000),
}

SUITES: dict[Feed, list[Rule]] = {
    ORDERS: list(ORDER_RULES.values()),
    RETURNS: [
        NotNull("return_id"),
        Unique("return_id"),
        NotNull("return_reason"),
        Between("refund_amount", 0, 500),
    ],
    COMPLAINTS: [
        NotNull("complaint_id"),
        Unique("complaint_id"),
        NotNull("complaint_type"),
        NotNull("resolved"),
    ],
    STORES: [
        NotNull("store_id"),
        Unique("store_id"),
        NotNull("country"),
        NotNull("region"),
    ],
}


class GateClosedError(Exception):
    """At least one validation suite failed."""

    def __init__(self, suites: Sequence[str]):
        super().__init__(f"Validation failed for: {', '.join(suites)}")
        self.suites = list(suites)


@dataclass(frozen=True)
class SuiteResult:
    """The result of running one validation suite."""

    suite: str
    rule_count: int
    failed_rules: int
    success: bool


def rule_report(
    tables: Mapping[Feed, DataFrame], suites: Mapping[Feed, Sequence[Rule]] = SUITES
) -> DataFrame:
    """Return the result of every rule in every suite. A failing suite does not stop the others from running."""
    reports = (
        evaluate(tables[feed], rules).select(lit(feed.name).alias("suite"), "*")
        for feed, rules in suites.items()
    )
    return reduce(DataFrame.union, reports)


def summarize_suites(report_df: DataFrame) -> list[SuiteResult]:
    """Aggregate a rule report by suite and log a warning for each failed suite."""
    totals_df = report_df.groupBy("suite").agg(
        count("*"), count_if(~col("success")), bool_and("success")
    )
    results = [SuiteResult(*row) for row in sorted(totals_df.collect())]
    for result in results:
        if not result.success:
            log.warning(
                "Suite %s failed %d of %d rules",
                result.suite,
                result.failed_rules,
                result.rule_count,
            )
    return results


def raise_on_failure(results: Sequence[SuiteResult]) -> None:
    """Raise a single ``GateClosedError`` listing all failed suites, if any."""
    if failed_suites := [result.suite for result in results if not result.success]:
        raise GateClosedError(failed_suites)


@job
def quality_rule_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the source rows that violate each validation rule."""
    return rule_report(read_feeds(spark, source_dir))


@job
def quality_gate(
    spark: SparkSession, source_dir: str, strict: bool = True
) -> DataFrame:
    """Run the four suites on the sources. In strict mode, raise a single error listing any that failed."""
    results = summarize_suites(quality_rule_report(spark, source_dir))
    if strict:
        raise_on_failure(results)
    run_allowed = all(result.success for result in results)
    return create_literal_df(
        spark,
        map(asdict, results),
        "suite string, rule_count bigint, failed_rules bigint, success boolean",
    ).withColumn("run_allowed", lit(run_allowed))


@job
def gate_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which suites pass and whether the load may proceed, without raising on validation failure."""
    return quality_gate(spark, source_dir, strict=False)
