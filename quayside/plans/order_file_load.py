"""Load order files into the warehouse, allowing for schema drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.defaults import RUN_AT
from quayside.jobs import job
from quayside.models.bronze import load_bronze, read_bronze
from quayside.models.silver import read_source_rates, write_silver
from quayside.plans.warehouse_load import load_raw
from quayside.schemas import COLUMN_TO_HEADER
from quayside.sources.order_files import ORDER_FILE_ENCODING, scan_order_files
from quayside.sources.tables import ORDERS
from quayside.storage.lake import Lake
from quayside.storage.warehouse import Warehouse


@job
def load_order_files(
    spark: SparkSession,
    source_dir: str,
    order_files: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
    encoding: str = ORDER_FILE_ENCODING,
) -> DataFrame:
    """Overwrite the orders in bronze, silver and the warehouse from order files, keeping the union of their columns.

    The files may add, drop or reorder columns. ``source_dir`` only supplies the day's exchange rates.
    """
    lake = Lake(spark, target_dir)
    lines_df = scan_order_files(lake, order_files, run_at.date(), encoding)
    load_bronze(lake, ORDERS, lines_df.withColumnsRenamed(COLUMN_TO_HEADER))
    write_silver(
        lake,
        ORDERS,
        read_bronze(lake, ORDERS),
        run_at,
        read_source_rates(spark, source_dir, run_at),
    )
    warehouse = Warehouse(lake)
    load_raw(warehouse, ORDERS)
    return warehouse.read(ORDERS.raw_table)
