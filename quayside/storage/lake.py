"""Data lake storage for all job output."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from quayside.storage import files
from quayside.storage.increments import AppendTable, KeyedTable, MissingTableError
from quayside.storage.scratch import create_scratch_folder


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write ``df`` with ``write_fn`` and return the row count without a second pass.

    The count is observed in the write's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    write_fn(df.observe(observation, count(lit(1)).alias("rows")))
    return observation.get["rows"]


class StagedData(NamedTuple):
    """Data staged in the lake but not yet published to a table."""

    rows: DataFrame
    folder: files.TemporaryFolder


class Lake:
    """Tables addressed by name, such as ``silver/orders``, under one root.

    Without a root the lake is a scratch folder that lasts as long as the application. ``table_format``
    applies to the tables that are replaced; incremental tables are always Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root or create_scratch_folder(spark))
        self.table_format = table_format
        # Cache the schemas of tables written by this instance to avoid a schema inference job on read.
        self._known_schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        if not files.exists(self.spark, self.path(name)):
            raise MissingTableError(f"There is no table {name} in {self.root}")
        return self.spark.read.load(
            self.path(name), self.table_format, self._known_schemas.get(name)
        )

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite a table. With ``partition_by``, overwrite only the partitions present in ``df``."""
        writer = df.write.format(self.table_format).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "dynamic"
            )
        writer.save(self.path(name))
        self._known_schemas[name] = df.schema

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.write(name, df)
        return self.read(name)

    @contextmanager
    def draft(self, df: DataFrame) -> Iterator[StagedData]:
        """Stage ``df`` for the duration of a ``with`` block so that it can be validated before publishing."""
        staging_dir = files.TemporaryFolder(self.spark, self.path("drafts"))
        try:
            df.write.save(f"{staging_dir.path}/rows", self.table_format)
            yield StagedData(
                self.spark.read.load(
                    f"{staging_dir.path}/rows", self.table_format, df.schema
                ),
                staging_dir,
            )
        finally:
            staging_dir.remove()

    def publish(self, name: str, staged: StagedData) -> DataFrame:
        """Overwrite a table with staged data and read it back.

        The files are moved rather than rewritten, so ``staged`` cannot be reused.
        """
        self.write(name, staged.rows.limit(0))
        staged.folder.move_data_files("rows", self.path(name))
        self.spark.catalog.refreshByPath(self.path(name))
        return self.read(name)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df``, and read back the whole table.

        Rebalancing writes each small partition as one file and splits large partitions across several tasks.
        """
        self.write(name, df.hint("rebalance", *partition_by), partition_by)
        return self.read(name)

    def empty_partition(
        self, name: str, schema_df: DataFrame, partition: Mapping[str, object]
    ) -> None:
        """Truncate one partition by overwriting it with an empty DataFrame based on the schema of ``schema_df``."""
        subdir = "/".join(f"{column}={value}" for column, value in partition.items())
        schema_df.drop(*partition).limit(0).write.save(
            f"{self.path(name)}/{subdir}", self.table_format, "overwrite"
        )

    def append_table(self, name: str) -> AppendTable:
        """Return a handle to an append-only table."""
        return AppendTable(self.spark, self.path(name))

    def keyed_table(
        self, name: str, keys: Sequence[str], clustered: bool = True
    ) -> KeyedTable:
        """Return a handle to a table that is upserted on ``keys``."""
        return KeyedTable(self.spark, self.path(name), keys, clustered)
