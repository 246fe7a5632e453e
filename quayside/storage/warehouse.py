"""The warehouse: a catalog database containing published models and raw tables with string-only columns.

Type casting is deferred to the staging views, so malformed values never fail a load.
"""

import hashlib
import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quayside.functions.text import quote_identifier
from quayside.operators.columns import sanitize_columns, stringify
from quayside.storage import files
from quayside.storage.increments import MissingTableError
from quayside.storage.lake import Lake, write_and_count

log = logging.getLogger(__name__)


def _string_columns_ddl(columns: list[str]) -> str:
    return ", ".join(f"{quote_identifier(name)} STRING" for name in columns)


class Warehouse:
    """Tables stored in a lake and registered in the session's catalog.

    The default database name is derived from a hash of the lake's root. Lakes cannot share a database.
    """

    def __init__(self, lake: Lake, database: str | None = None):
        self.lake = lake
        self.spark = lake.spark
        self.database = (
            database
            or "quayside_" + hashlib.sha256(lake.root.encode()).hexdigest()[:12]
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {self._location('')}"
        )
        if database:
            location = unquote(
                self.spark.catalog.getDatabase(f"`{database}`").locationUri
            )
            if files.qualify_path(self.spark, location) != lake.path("warehouse"):
                raise ValueError(
                    f"The database {database} belongs to {location}, not to the lake in {lake.root}"
                )

    def reload(self, table: str, df: DataFrame) -> int:
        """Overwrite a table, creating it if needed, and return the number of rows loaded."""
        aligned_df = self._fit(table, df)
        row_count = write_and_count(
            aligned_df,
            lambda out: out.write.insertInto(self.name_of(table), overwrite=True),
        )
        if not row_count:
            log.warning("No rows were loaded into %s; the table is now empty", table)
        return row_count

    def load_partitions(self, table: str, df: DataFrame, partition_by: str) -> int:
        """Idempotently overwrite only the partitions present in ``df``, and return the number of rows loaded."""
        aligned_df = self._fit(table, df, partition_by)
        return write_and_count(
            aligned_df,
            lambda out: out.write.insertInto(self.name_of(table), overwrite=True),
        )

    def read(self, table: str) -> DataFrame:
        """Read a table, falling back to its files if an earlier application loaded it using a different catalog."""
        if self.spark.catalog.tableExists(self.name_of(table)):
            return self.spark.table(self.name_of(table))
        if not files.exists(self.spark, self._path(table)):
            raise MissingTableError(
                f"{table} has not been loaded into the warehouse in {self.lake.root}"
            )
        return stringify(self.spark.read.parquet(self._path(table)))

    def register(self, table: str, lake_table: str) -> None:
        """Register a lake table in the catalog as an external table, or refresh it if already registered."""
        if self.spark.catalog.tableExists(self.name_of(table)):
            self.spark.catalog.refreshTable(self.name_of(table))
        else:
            path = self.lake.path(lake_table)
            schema = self.lake.read(lake_table).schema
            self.spark.catalog.createTable(
                self.name_of(table), path, self.lake.table_format, schema
            )

    def register_view(self, view: str, query: str) -> None:
        """Create or replace a persistent view in the catalog."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(view)} AS {query}")

    def name_of(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"

    def _fit(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Cast ``df`` to strings and match the table's column order, since ``insertInto`` resolves by position.

        Creates the table if needed and adds any new columns to its schema. Columns missing from ``df`` are null.
        """
        string_df = stringify(sanitize_columns(df))
        name = self.name_of(table)
        if not self.spark.catalog.tableExists(name):
            self._create(table, string_df.columns, partition_by)
        existing_cols = {column.lower() for column in self.spark.table(name).columns}
        if new_cols := [
            column
            for column in string_df.columns
            if column.lower() not in existing_cols
        ]:
            log.warning("%s gains the columns %s", table, new_cols)
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({_string_columns_ddl(new_cols)})"
            )
        df_cols = {
            column.lower(): quote_identifier(column) for column in string_df.columns
        }
        null_col = lit(None).cast("string")
        return string_df.select(
            *(
                df_cols.get(column.lower(), null_col)
                for column in self.spark.table(name).columns
            )
        )

    def _create(self, table: str, columns: list[str], partition_by: str | None) -> None:
        name = self.name_of(table)
        schema_ddl = _string_columns_ddl(columns)
        layout = (
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_by})"
            if partition_by
            else ""
        )
        files.make_folder(self.spark, self._path(table))
        self.spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet {layout} LOCATION {self._location(table)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _path(self, table: str) -> str:
        return self.lake.path(f"warehouse/{table.lower()}")

    def _location(self, table: str) -> str:
        return "'" + self._path(table).replace("\\", "\\\\").replace("'", "\\'") + "'"
