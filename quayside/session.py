"""SparkSession creation, temporary config overrides and parallel job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen output for full order rows is too large for the JVM to compile well; narrower plans still use it.
    "spark.sql.codegen.maxFields": "20",
    # A refresh compiles several hundred expressions, and successive runs and deliveries reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Active overrides: (session, config key) -> (reference count, original value).
_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_CONF_OVERRIDES_LOCK = Lock()


def build_session(
    name: str = "quayside",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's config. Memory and partition counts are left to the cluster."""
    builder = SparkSession.builder.appName(name).config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value within a ``with`` block.

    Contexts may overlap, even across threads: the first sets the value, and the last to exit restores the original.
    """
    with _CONF_OVERRIDES_LOCK:
        ref_count, original_value = _CONF_OVERRIDES.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        if not ref_count:
            spark.conf.set(name, value)
        _CONF_OVERRIDES[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            ref_count, original_value = _CONF_OVERRIDES.pop((spark, name))
            if ref_count > 1:
                _CONF_OVERRIDES[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` concurrently on a small number of items, so small tables don't queue behind a large one.

    All actions run to completion before the first error, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return list(map_in_parallel(spark, lambda action: action(), actions).values())
