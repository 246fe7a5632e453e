"""The daily refresh: a resumable nine-stage pipeline from the sources to the star schema."""

import json
import logging
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from quayside.defaults import RUN_AT
from quayside.jobs import job
from quayside.models.bronze import draft_bronze, load_bronze, read_bronze
from quayside.models.catalog_views import register_staging_view
from quayside.models.history import CUSTOMER_HISTORY, HISTORIES
from quayside.models.marts import publish_marts, read_marts
from quayside.models.silver import read_silver, write_silver
from quayside.models.staging import VIEWS, stage_all
from quayside.operators.partitioning import wide_rows
from quayside.plans.landing import land_all, raise_on_landing_failure
from quayside.plans.warehouse_load import load_raw
from quayside.quality.model_tests import check_models
from quayside.quality.suites import raise_on_failure, rule_report, summarize_suites
from quayside.session import map_in_parallel, run_in_parallel
from quayside.sources.database import Database
from quayside.sources.landing import in_source_shape, read_landed, read_landing_files
from quayside.sources.origins import SourceConfig
from quayside.sources.rates import get_rates_for_day, read_landed_documents
from quayside.sources.tables import FEEDS, ORDERS, Feed
from quayside.storage import files
from quayside.storage.increments import to_increment_number
from quayside.storage.lake import StagedData, Lake
from quayside.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

VALIDATION_REPORT = "reports/validation"
MODEL_TEST_REPORT = "reports/model_tests"

# Maps each published table to its key column and the optional column summed for its control total.
CONTROL_COLUMNS = {
    "dim_customers": ("customer_id", "lifetime_value_usd"),
    "dim_products": ("product_id", None),
    "dim_stores": ("store_id", None),
    "dim_dates": ("date_id", None),
    "fct_orders": ("order_id", "order_value_gbp"),
    "fct_returns": ("return_id", "refund_amount"),
    "fct_shipping_performance": ("order_id", "shipping_delay_days"),
    "customer_history": ("customer_id", None),
    "product_history": ("product_id", None),
}

Steps = dict[str, Callable[[], object]]


@dataclass
class RunProgress:
    """Checkpoint state for a run: the latest attempt number and the attempt in which each stage finished."""

    attempt: int = 0
    finished: dict[str, int] = field(default_factory=dict)


class RefreshRun:
    """A single refresh run, identified by its lake and run time.

    Each stage reads only the persisted output of earlier stages and overwrites its own, so any stage can be
    rerun after an interruption. If ``strict``, a failed validation suite aborts the run before bronze.
    """

    def __init__(
        self,
        lake: Lake,
        sources: SourceConfig,
        run_at: datetime,
        strict: bool = True,
        catalog_database: str | None = None,
    ):
        self.lake = lake
        self.spark = lake.spark
        self.origins = sources
        self.run_at = run_at
        self.strict = strict
        self.warehouse = Warehouse(lake, catalog_database)
        self._journal = lake.path(f"runs/{to_increment_number(run_at)}")
        self._scratch = ExitStack()
        self._parsed: dict[Feed, StagedData] = {}
        self._views: dict[str, DataFrame] = {}

    def stages(self) -> dict[str, Steps]:
        """Return the stages in execution order, each with its named steps. Steps within a stage run in parallel."""

        def build_feed_steps(step: Callable[[Feed], object]) -> Steps:
            return {feed.name: partial(step, feed) for feed in FEEDS}

        return {
            "land": {"sources": self._land},
            "validate": {"suites": self._validate},
            "bronze": build_feed_steps(
                lambda feed: load_bronze(self.lake, feed, self._landed(feed))
            ),
            "silver": build_feed_steps(self._refine),
            "raw": build_feed_steps(partial(load_raw, self.warehouse)),
            "staging": {
                name: partial(register_staging_view, self.warehouse, name)
                for name in VIEWS
            },
            "history": {"histories": self._update_histories},
            "marts": {"marts": self._publish_marts},
            "test": {"models": self._check_models},
        }

    def run(self, resume: bool = False, stop_after: str | None = None) -> RunProgress:
        """Run a new attempt from the start, or from the first unfinished stage if ``resume`` is set.

        ``stop_after`` names the last step to execute, such as ``raw/orders``.
        """
        stages = self.stages()
        plan = [f"{stage}/{step}" for stage, steps in stages.items() for step in steps]
        if stop_after is not None:
            if stop_after not in plan:
                raise ValueError(
                    f"There is no step {stop_after}; the steps are {', '.join(plan)}"
                )
            plan = plan[: plan.index(stop_after) + 1]

        previous_progress = self.progress()
        progress = RunProgress(
            previous_progress.attempt + 1, previous_progress.finished if resume else {}
        )
        self._record(progress)
        self._parsed, self._views = {}, {}
        with wide_rows(self.spark), self._scratch:
            for stage, steps in stages.items():
                if stage in progress.finished:
                    continue
                planned_actions = [
                    action
                    for step, action in steps.items()
                    if f"{stage}/{step}" in plan
                ]
                run_in_parallel(self.spark, *planned_actions)
                if len(planned_actions) < len(steps):
                    break
                progress.finished[stage] = progress.attempt
                self._record(progress)
                log.info("Finished stage %s", stage)
        return progress

    def progress(self) -> RunProgress:
        """Load the progress saved by the latest attempt."""
        entries = files.list_names(self.spark, self._journal)
        if not entries:
            return RunProgress()
        return RunProgress(
            **json.loads(
                files.read_marker(self.spark, f"{self._journal}/{entries[-1]}")
            )
        )

    def _landed(self, feed: Feed) -> StagedData:
        """Parse and stage a feed's landing files once, for reuse by validation and the bronze load."""
        if feed not in self._parsed:
            landed_df = read_landing_files(self.lake, feed)
            self._parsed[feed] = self._scratch.enter_context(
                draft_bronze(self.lake, landed_df)
            )
        return self._parsed[feed]

    def _typed_views(self) -> dict[str, DataFrame]:
        """Return the staging DataFrames, built from silver so that models don't have to re-parse the raw text."""
        if not self._views:
            self._views = stage_all(
                {feed: read_silver(self.lake, feed) for feed in FEEDS}
            )
        return self._views

    def _record(self, progress: RunProgress) -> None:
        entry_path = f"{self._journal}/attempt-{progress.attempt:06}-stages-{len(progress.finished):02}.json"
        files.write_marker(self.spark, entry_path, json.dumps(asdict(progress)))

    def _land(self) -> None:
        results = land_all(self.lake, self.origins, self.run_at.date(), compress=True)
        # Tolerate a missing rate document, since silver has fallback rates. An unreadable source must still fail.
        raise_on_landing_failure(
            [result for result in results if not result.unanswered]
        )

    def _validate(self) -> None:
        staged_by_feed = map_in_parallel(self.spark, self._landed, FEEDS)
        report_df = rule_report(
            {
                feed: in_source_shape(feed, staged.rows)
                for feed, staged in staged_by_feed.items()
            }
        )
        results = summarize_suites(self.lake.replace(VALIDATION_REPORT, report_df))
        if self.strict:
            raise_on_failure(results)

    def _refine(self, feed: Feed) -> None:
        rates = (
            get_rates_for_day(read_landed_documents(self.lake), self.run_at.date())
            if feed == ORDERS
            else {}
        )
        write_silver(self.lake, feed, read_bronze(self.lake, feed), self.run_at, rates)

    def _update_histories(self) -> None:
        orders = read_silver(self.lake, ORDERS)
        run_in_parallel(
            self.spark,
            *(
                partial(history.update, self.lake, orders, self.run_at)
                for history in HISTORIES
            ),
        )
        for history in HISTORIES:
            history.register(self.warehouse)

    def _publish_marts(self) -> None:
        for name in publish_marts(self.lake, self._typed_views(), self.run_at):
            self.warehouse.register(name, f"marts/{name}")

    def _check_models(self) -> None:
        self.lake.replace(
            MODEL_TEST_REPORT,
            check_models({**self._typed_views(), **read_marts(self.lake)}),
        )


def read_published_tables(lake: Lake) -> dict[str, DataFrame]:
    """Read the published marts and history tables, keyed by name."""
    return read_marts(lake) | {
        history.name: history.table(lake).read() for history in HISTORIES
    }


def compute_control_totals(lake: Lake) -> DataFrame:
    """Compute the row count, distinct key count and control total of each published mart and history table."""
    tables = read_published_tables(lake)
    total_dfs = (
        tables[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key_col).alias("key_count"),
            (F.sum(amount_col) if amount_col else lit(None))
            .cast("double")
            .alias("control_total"),
        )
        for name, (key_col, amount_col) in CONTROL_COLUMNS.items()
    )
    return reduce(DataFrame.union, total_dfs)


def build_stage_report(run: RefreshRun) -> DataFrame:
    """Report, for each stage of a finished run, the attempt that completed it and its order-related row count."""
    lake = run.lake
    stored_count = count("*")
    checked_count = F.max("row_count")
    stage_metrics = {
        "land": (read_landed(lake, ORDERS), stored_count),
        "validate": (
            lake.read(VALIDATION_REPORT).filter(col("suite") == ORDERS.name),
            checked_count,
        ),
        "bronze": (read_bronze(lake, ORDERS), stored_count),
        "silver": (read_silver(lake, ORDERS), stored_count),
        "raw": (run.warehouse.read(ORDERS.raw_table), stored_count),
        "staging": (run.warehouse.read("stg_orders"), stored_count),
        "history": (CUSTOMER_HISTORY.table(lake).read(), stored_count),
        "marts": (lake.read("marts/fct_orders"), stored_count),
        "test": (
            lake.read(MODEL_TEST_REPORT).filter(col("model") == "fct_orders"),
            checked_count,
        ),
    }
    attempt_by_stage = run.progress().finished
    stage_dfs = (
        output_df.agg(
            lit(stage).alias("stage"),
            lit(stage_no).cast("long").alias("stage_no"),
            lit(attempt_by_stage[stage]).cast("long").alias("finished_in_attempt"),
            count_expr.alias("row_count"),
        )
        for stage_no, (stage, (output_df, count_expr)) in enumerate(
            stage_metrics.items(), start=1
        )
    )
    return reduce(DataFrame.union, stage_dfs)


@job
def refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    run_at: datetime,
    strict: bool = True,
    resume: bool = False,
    order_files: str | None = None,
    database: Database | None = None,
    store_sheet: str | None = None,
    rate_answers: str | None = None,
    catalog_database: str | None = None,
) -> DataFrame:
    """Run the daily refresh: land, validate, rebuild all layers. If ``strict``, a failed suite aborts before bronze."""
    lake = Lake(spark, target_dir)
    sources = SourceConfig(source_dir, order_files, database, store_sheet, rate_answers)
    RefreshRun(lake, sources, run_at, strict, catalog_database).run(resume)
    return compute_control_totals(lake)


@job
def batch_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run the daily refresh on sources with known quality issues, recording failed suites but processing all rows."""
    return refresh(spark, source_dir, target_dir, run_at, strict=False)


@job
def batch_refresh_resume(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
    stop_after: str = "raw/orders",
) -> DataFrame:
    """Test recovery by stopping a refresh mid-stage and resuming from saved progress, then return the stage report."""
    lake = Lake(spark, target_dir)
    RefreshRun(lake, SourceConfig(source_dir), run_at, strict=False).run(
        stop_after=stop_after
    )
    resumed_run = RefreshRun(lake, SourceConfig(source_dir), run_at, strict=False)
    resumed_run.run(resume=True)
    return build_stage_report(resumed_run)
