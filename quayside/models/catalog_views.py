"""SQL definitions of the staging views, since a catalog can only persist views across sessions as SQL text.

The views read a warehouse's all-string raw tables and match the output of :mod:`quayside.models.staging`.
"""

from collections.abc import Mapping

from pyspark.sql.types import DataType, StructField

from quayside.functions.parsing import parse_timestamp_sql
from quayside.models.staging import SOURCE_COLUMN_MAP, VIEWS
from quayside.schemas import DATE, FLAG, NUMBER, TEXT, TIME, WHOLE
from quayside.storage.warehouse import Warehouse

_DISTINCT_VIEWS = ("stg_customers", "stg_products", "stg_exchange_rates")


def _cast_sql(column: str, data_type: DataType) -> str:
    sql_by_type = {
        TEXT: column,
        FLAG: f"upper({column}) <=> 'TRUE'",
        TIME: parse_timestamp_sql(column),
        DATE: f"CAST({parse_timestamp_sql(column)} AS DATE)",
    }
    return sql_by_type.get(
        data_type, f"try_cast({column} AS {data_type.simpleString()})"
    )


_SALES_SQL = _cast_sql("sales", NUMBER)
_SHIPPING_DAYS_SQL = ", ".join(
    _cast_sql(SOURCE_COLUMN_MAP[f"days_shipping_{suffix}"], WHOLE)
    for suffix in ("real", "scheduled")
)

# SQL for columns that need more than a cast of a single raw column.
_DERIVED_COLUMNS: Mapping[str, str] = {
    "shipping_delay_days": f"try_subtract({_SHIPPING_DAYS_SQL})",
    "region": "upper(trim(region))",
    "rate_date": _cast_sql("processed_at", TIME),
    "usd_rate": f"try_divide({_cast_sql('order_value_usd', NUMBER)}, {_SALES_SQL})",
    "gbp_rate": f"try_divide({_cast_sql('order_value_gbp', NUMBER)}, {_SALES_SQL})",
    "eur_rate": f"try_divide({_cast_sql('order_value_eur', NUMBER)}, {_SALES_SQL})",
}
_VIEW_FILTERS = {"stg_exchange_rates": f"{_SALES_SQL} IS NOT NULL"}


def register_staging_view(warehouse: Warehouse, name: str) -> None:
    """Create or replace a staging view in the warehouse's database, over that warehouse's raw table."""
    feed, staging_fn = VIEWS[name]
    raw_df = warehouse.read(feed.raw_table)
    raw_columns = set(raw_df.columns)

    def build_select_expr(field: StructField) -> str:
        source_column = (
            field.name
            if field.name in raw_columns
            else SOURCE_COLUMN_MAP.get(field.name)
        )
        return f"{_DERIVED_COLUMNS.get(field.name) or _cast_sql(source_column, field.dataType)} AS {field.name}"

    warehouse.register_view(
        name,
        f"SELECT {'DISTINCT' if name in _DISTINCT_VIEWS else 'ALL'} {', '.join(map(build_select_expr, staging_fn(raw_df).schema))} "
        f"FROM {warehouse.name_of(feed.raw_table)} WHERE {_VIEW_FILTERS.get(name, 'true')}",
    )
