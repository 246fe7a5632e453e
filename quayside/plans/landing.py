"""Land all five sources independently, so that a failure in one doesn't block the others."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.defaults import RUN_AT
from quayside.jobs import job
from quayside.operators.literals import create_literal_df
from quayside.session import map_in_parallel
from quayside.sources import rates
from quayside.sources.landing import land, read_landing_files
from quayside.sources.origins import SourceConfig
from quayside.sources.tables import FEEDS, Feed
from quayside.storage.lake import Lake

log = logging.getLogger(__name__)

RATES_SOURCE = "exchange_rates"


@dataclass(frozen=True)
class Landing:
    """The result of landing one source, with status ``landed``, ``skipped`` or ``failed``.

    ``unanswered`` means the rate service returned no valid document, the only failure that is not an I/O error.
    """

    source: str
    status: str
    row_count: int = 0
    error: str | None = None
    unanswered: bool = False


class LandingError(Exception):
    """At least one source could not be landed."""

    def __init__(self, failures: Sequence[Landing]):
        super().__init__(
            "Could not land "
            + "; ".join(f"{failure.source}: {failure.error}" for failure in failures)
        )
        self.sources = [failure.source for failure in failures]


def _land_feed(
    lake: Lake, origins: SourceConfig, day: date, feed: Feed, compress: bool
) -> Landing:
    source_df = origins.read(lake, feed, day)
    if source_df is None:
        log.warning(
            "The %s source is missing; its old landing files are kept", feed.name
        )
        return Landing(feed.name, "skipped")
    written_count = land(lake, feed, source_df, compress)
    return Landing(feed.name, "landed" if written_count else "skipped", written_count)


def _land_rates(lake: Lake, origins: SourceConfig, day: date) -> Landing:
    date_filter = col("run_date") == day
    if not rates.land_documents(
        lake, origins.rate_documents(lake.spark, day).filter(date_filter)
    ):
        return Landing(
            RATES_SOURCE,
            "failed",
            0,
            f"the rate service gave no valid document on {day}",
            unanswered=True,
        )
    rates_df = rates.explode_rates(
        rates.read_landed_documents(lake).filter(date_filter)
    )
    return Landing(RATES_SOURCE, "landed", rates_df.count())


def _land_and_verify(
    lake: Lake, origins: SourceConfig, day: date, feed: Feed, compress: bool
) -> Landing:
    result = _land_feed(lake, origins, day, feed, compress)
    if (
        result.row_count
        and (read_count := read_landing_files(lake, feed).count()) != result.row_count
    ):
        raise OSError(
            f"{result.row_count} records were written, but {read_count} can be read back"
        )
    return result


def land_all(
    lake: Lake,
    origins: SourceConfig,
    day: date,
    verify: bool = False,
    compress: bool = False,
) -> list[Landing]:
    """Try to land every source and return the results. With ``verify``, re-read feed files to check row counts."""
    land_feed = _land_and_verify if verify else _land_feed
    landing_tasks: dict[str, Callable[[], Landing]] = {
        **{
            feed.name: partial(land_feed, lake, origins, day, feed, compress)
            for feed in FEEDS
        },
        RATES_SOURCE: partial(_land_rates, lake, origins, day),
    }

    def try_land_source(source: str) -> Landing:
        try:
            return landing_tasks[source]()
        except Exception as error:
            log.exception("Landing %s failed", source)
            return Landing(
                source,
                "failed",
                error=f"{type(error).__name__}: {error}".splitlines()[0],
            )

    return list(map_in_parallel(lake.spark, try_land_source, landing_tasks).values())


def raise_on_landing_failure(results: Sequence[Landing]) -> None:
    """Raise a single :class:`LandingError` listing all failed sources, if any."""
    if failures := [result for result in results if result.status == "failed"]:
        raise LandingError(failures)


@job
def land_sources(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
    strict: bool = True,
) -> DataFrame:
    """Land the four feeds and the day's exchange rates. If ``strict``, raise a single error for any failed sources."""
    results = land_all(
        Lake(spark, target_dir), SourceConfig(source_dir), run_at.date(), verify=True
    )
    if strict:
        raise_on_landing_failure(results)
    return create_literal_df(
        spark,
        map(asdict, results),
        "source string, status string, row_count bigint, error string",
    )


@job
def landing_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Land all five sources, and report failures in the result instead of raising."""
    return land_sources(spark, source_dir, target_dir, run_at, strict=False)
