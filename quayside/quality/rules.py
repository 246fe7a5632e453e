"""Column validation rules, with helpers to count violations and flag invalid rows."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from quayside.functions.measures import sum_or_zero
from quayside.operators.columns import nans_to_null
from quayside.operators.joins import lookup_join


@dataclass(frozen=True)
class Rule(ABC):
    """A constraint that every value in ``column`` should satisfy. NaN is treated as null."""

    column: str
    name: ClassVar[str]

    @property
    def label(self) -> str:
        """The label attached to rows that violate this rule."""
        return f"{self.column}:{self.name}"


class RowRule(Rule):
    """A rule evaluated independently for each row, so it also works on streaming DataFrames."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a boolean column that is true for rows that violate the rule and is never null."""


class ValueRule(Rule):
    """A rule evaluated per distinct non-null value. Every row with an invalid value is a violation."""

    @abstractmethod
    def judge(self, value_counts_df: DataFrame) -> DataFrame:
        """Add an ``is_bad`` flag to a DataFrame of distinct values and their row counts (``copies``)."""

    def verdicts(self, df: DataFrame) -> DataFrame:
        """Return each distinct value with ``copies`` and ``is_bad``. Counts are pre-aggregated before the shuffle."""
        flagged_df = self.judge(df.groupBy(self.column).agg(count("*").alias("copies")))
        return flagged_df.withColumn(
            "is_bad", col("is_bad") & col(self.column).isNotNull()
        )


class NotNull(RowRule):
    """Values must not be null. Empty strings are allowed."""

    name = "not_null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Between(RowRule):
    """Non-null values must fall within an inclusive range."""

    low: float
    high: float
    name = "between"

    def is_broken(self) -> Column:
        return coalesce(~col(self.column).between(self.low, self.high), lit(False))


class Unique(ValueRule):
    """Non-null values must be unique."""

    name = "unique"

    def judge(self, value_counts_df: DataFrame) -> DataFrame:
        return value_counts_df.withColumn("is_bad", col("copies") > 1)


@dataclass(frozen=True)
class ExistsIn(ValueRule):
    """Non-null values must exist in the single-column DataFrame ``target`` (referential integrity)."""

    target: DataFrame
    name = "relationship"

    def judge(self, value_counts_df: DataFrame) -> DataFrame:
        reference_df = self.target.toDF("known").distinct()
        joined_df = value_counts_df.join(
            reference_df, col(self.column) == col("known"), "left"
        )
        return joined_df.withColumn("is_bad", col("known").isNull()).drop("known")


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the rules and return one row per rule: ``(column_name, rule, row_count, unexpected, success)``.

    All row rules share one pass over the table; each value rule reads only its own column.
    """

    def build_result(rule: Rule, row_count: Column, unexpected_count: Column) -> Column:
        return struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            row_count.alias("row_count"),
            unexpected_count.alias("unexpected"),
        )

    df = nans_to_null(df)
    violation_count = when(col("is_bad"), col("copies"))
    reports = [
        rule.verdicts(df).agg(
            array(
                build_result(rule, sum_or_zero("copies"), sum_or_zero(violation_count))
            )
        )
        for rule in rules
        if isinstance(rule, ValueRule)
    ]
    if row_rules := [rule for rule in rules if isinstance(rule, RowRule)]:
        agg_exprs = [
            build_result(rule, count("*"), count_if(rule.is_broken()))
            for rule in row_rules
        ]
        reports.append(df.agg(array(*agg_exprs)))
    results_df = (
        reduce(DataFrame.union, reports).toDF("outcomes").select(inline("outcomes"))
    )
    return results_df.withColumn("success", col("unexpected") == 0)


def flag_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``broken_rules``: the sorted, comma-separated labels of the rules a row violates, or null if none."""
    flagged_df, labels = nans_to_null(df), []
    for index, rule in enumerate(sorted(rules, key=lambda rule: rule.label)):
        if isinstance(rule, RowRule):
            is_violation = rule.is_broken()
        else:
            invalid_values_df = (
                rule.verdicts(nans_to_null(df))
                .filter("is_bad")
                .select(rule.column, "is_bad")
            )
            flagged_df = lookup_join(
                flagged_df,
                invalid_values_df.toDF(rule.column, f"_breaks_{index}"),
                [rule.column],
            )
            is_violation = col(f"_breaks_{index}")
        labels.append(when(is_violation, rule.label))
    return flagged_df.select(
        *df.columns, nullif(concat_ws(",", *labels), lit("")).alias("broken_rules")
    )
