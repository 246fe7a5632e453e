"""Read raw Latin-1 order CSVs from a directory or from a table of unparsed records."""

import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    collect_list,
    count,
    decode,
    from_csv,
    inline,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from quayside.functions.parsing import (
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    from_text,
    parse_timestamp,
)
from quayside.functions.text import clean_name
from quayside.jobs import job
from quayside.operators.columns import clean_names, sanitize_columns, with_types
from quayside.operators.joins import lookup_join
from quayside.operators.literals import create_literal_df
from quayside.operators.partitioning import spread
from quayside.operators.running import running_total
from quayside.schemas import (
    COLUMN_TO_HEADER,
    ORDER_FIELDS,
    ORDER_HEADERS,
    TEXT,
    build_schema,
)
from quayside.session import map_in_parallel, run_in_parallel
from quayside.sources.landing import CSV_DIALECT, read_header
from quayside.sources.tables import ORDERS, read_source
from quayside.storage.lake import Lake
from quayside.storage.scratch import cached, materialize

ORDER_FILE_ENCODING = "ISO-8859-1"
MALFORMED_RECORDS_TABLE = "quarantine/order_records"

_RECORD_SCHEMA = build_schema(**dict.fromkeys(ORDER_FIELDS, TEXT), malformed=TEXT)


def _group_files(spark: SparkSession, path: str) -> dict[tuple[str, ...], bool]:
    """Group files by header and by presence of multiline quoted fields, returning ``{paths: multiline}``."""
    line = F.col("value")
    is_header_candidate = (F.col("_metadata.file_block_start") == 0) & (
        octet_length(line) > 0
    )
    lines_df = spark.read.text(path).select(
        "_metadata.file_path",
        when(is_header_candidate, monotonically_increasing_id()).alias("place"),
        xxhash64(line).alias("digest"),
        ((octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1).alias(
            "open_quote"
        ),
    )
    agg_exprs = min_by("digest", "place").alias("header"), bool_or("open_quote").alias(
        "line_breaks"
    )
    file_groups = (
        lines_df.groupBy("file_path")
        .agg(*agg_exprs)
        .dropna()
        .groupBy("header", "line_breaks")
    )
    return {
        tuple(
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri)) for uri in uris
        ): multiline
        for _, multiline, uris in file_groups.agg(
            sort_array(collect_list("file_path"))
        ).collect()
    }


def _read_group(
    spark: SparkSession,
    paths: Sequence[str],
    multiline: bool,
    encoding: str,
    positions: Mapping[str, int | None],
) -> DataFrame:
    """Read CSV files that share a layout. ``positions`` maps each field to its column index, or None if absent."""
    schema = build_schema(
        **{f"_{pos}": TEXT for pos in sorted(set(positions.values()) - {None})},
        malformed=TEXT,
    )
    dtypes = {field.name: field.dataType for field in ORDERS.schema}
    raw_cols = {
        name: lit(None).cast(TEXT) if pos is None else F.col(f"_{pos}")
        for name, pos in positions.items()
    }
    reader = spark.read.options(**CSV_DIALECT, columnNameOfCorruptRecord="malformed")
    return reader.csv(
        list(paths), schema, header=True, multiLine=multiline, encoding=encoding
    ).select(
        struct(
            input_file_name().alias("file"), input_file_block_start().alias("start")
        ).alias("piece"),
        monotonically_increasing_id().alias("place"),
        "malformed",
        struct(
            *(
                from_text(col, dtypes.get(name, TEXT)).alias(name)
                for name, col in raw_cols.items()
            )
        ).alias("fields"),
    )


def _add_record_numbers(records_df: DataFrame) -> DataFrame:
    """Add per-file and global record numbers. Relies on generated IDs being consecutive within an input split."""
    splits_df = records_df.groupBy("piece").agg(
        count("*").alias("records"), F.max("place").alias("last_place")
    )
    file_window = Window.partitionBy("piece.file").orderBy("piece.start")
    splits_df = splits_df.withColumn(
        "last_index", F.sum("records").over(file_window) - 1
    )
    splits_df = materialize(
        running_total(splits_df, [], ["piece"], F.col("records"), "last_no")
    )
    offset_from_end = F.col("last_place") - F.col("place")
    return lookup_join(records_df, splits_df, ["piece"], "inner").select(
        url_decode(
            replace(substring_index("piece.file", "/", -1), lit("+"), lit("%2B"))
        ).alias("file_name"),
        (F.col("last_index") - offset_from_end).alias("record_index"),
        (F.col("last_no") - offset_from_end).alias("record_no"),
        "malformed",
        "fields",
    )


def read_order_records(
    spark: SparkSession, path: str, encoding: str = ORDER_FILE_ENCODING
) -> DataFrame:
    """Read all data records from order CSVs with headers. Columns and column order may differ between files.

    ``fields`` holds the typed order line columns (null if missing from a file), followed by any extra columns
    as strings under sanitized names. Distinct headers whose sanitized names collide are rejected. If a record's
    field count differs from its header's, its raw text is kept in ``malformed``. Empty lines are skipped.
    ``record_index`` is 0-based within each ``file_name``; ``record_no`` is 1-based across all files.

    Large files are split across tasks unless they contain multiline quoted fields.
    """
    file_groups = _group_files(spark, path)
    headers = map_in_parallel(
        spark, lambda paths: read_header(spark, paths[0], encoding), sorted(file_groups)
    )
    unique_headers = list(
        dict.fromkeys(
            header for group_headers in headers.values() for header in group_headers
        )
    )
    canonical_names = {
        name.lower(): name
        for name in [
            *ORDERS.schema.names,
            *clean_names(unique_headers),
            *ORDERS.schema.names,
        ]
    }

    def read_files(paths: Sequence[str]) -> DataFrame:
        header_positions = {
            name.lower(): pos
            for pos, name in enumerate(
                clean_names(headers.get(paths, list(ORDER_HEADERS)))
            )
        }
        positions = {
            name: header_positions.get(lower_name)
            for lower_name, name in canonical_names.items()
        }
        return _read_group(
            spark, paths, file_groups.get(paths, False), encoding, positions
        )

    return _add_record_numbers(
        materialize(reduce(DataFrame.union, map(read_files, file_groups or [()])))
    )


def scan_order_files(
    lake: Lake, path: str, file_date: date, encoding: str = ORDER_FILE_ENCODING
) -> DataFrame:
    """Read order files as order lines, keeping all columns, and quarantine malformed records in the lake.

    Unless the files supply them, ``file_date`` defaults to the given date and ``line_no`` is assigned by file name
    and record position. ``line_no`` determines which line of an order counts as its first.
    """
    records_df = read_order_records(lake.spark, path, encoding)
    lake.write(
        MALFORMED_RECORDS_TABLE,
        records_df.filter("malformed IS NOT NULL").drop("fields"),
    )
    line_no = coalesce("fields.line_no", "record_no")
    file_date_col = coalesce("fields.file_date", lit(file_date))
    line = (
        F.col("fields")
        .withField("line_no", line_no)
        .withField("file_date", file_date_col)
    )
    return (
        records_df.filter("malformed IS NULL")
        .select(line.alias("line"))
        .select("line.*")
    )


def split_records(records_df: DataFrame) -> DataFrame:
    """Drop header rows and parse records into 36 string columns, setting ``is_valid`` if the field count matches."""
    headers_df = materialize(
        records_df.groupBy("file_name").agg(F.min("record_no").alias("record_no"))
    )
    text = decode("record_bytes", ORDER_FILE_ENCODING)
    fields = from_csv(
        text,
        _RECORD_SCHEMA.simpleString(),
        {**CSV_DIALECT, "columnNameOfCorruptRecord": "malformed"},
    )
    return (
        spread(records_df, "record_no")
        .join(headers_df, "record_no", "left_anti")
        .select("*", inline(array(fields)))
        .withColumn(
            "is_valid", F.col("malformed").isNull() & (length("record_bytes") > 0)
        )
        .drop("malformed")
    )


def ingest_records(lake: Lake, records_df: DataFrame) -> list[DataFrame]:
    """Write typed valid records to bronze with sanitized column names; quarantine malformed ones as raw bytes."""
    malformed_bytes = when(~F.col("is_valid"), F.col("record_bytes"))
    with cached(
        split_records(records_df).withColumn("record_bytes", malformed_bytes)
    ) as parsed_df:
        typed_df = with_types(
            parsed_df.filter("is_valid").select(
                "record_no", "file_name", *ORDER_FIELDS
            ),
            **ORDER_FIELDS,
        )
        return run_in_parallel(
            lake.spark,
            lambda: lake.replace(
                "bronze/depot_orders",
                sanitize_columns(typed_df.withColumnsRenamed(COLUMN_TO_HEADER)),
            ),
            lambda: lake.replace(
                "quarantine/depot_orders",
                parsed_df.filter("NOT is_valid").select(*records_df.columns),
            ),
        )


@job
def orders_csv_ingest(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Parse the depot order records into a typed table and quarantine malformed records.

    Returns the main fields of every stored record; they are null for malformed records.
    """
    valid_df, malformed_df = ingest_records(
        Lake(spark, target_dir), read_source(spark, source_dir, "order_csv_records")
    )
    accepted_df = valid_df.toDF(*(name.lower() for name in valid_df.columns)).select(
        "record_no",
        "file_name",
        lit(True).alias("is_valid"),
        "order_id",
        parse_timestamp(F.col("order_date_dateorders")).alias("order_date"),
        "order_city",
        "sales",
        "order_item_quantity",
        "order_item_discount",
        "days_for_shipping_real",
        "customer_state",
        "customer_zipcode",
        "product_name",
        "product_price",
        "product_description",
    )
    rejected_df = malformed_df.select(
        "record_no", "file_name", lit(False).alias("is_valid")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Classify every value in the valid records and infer the narrowest compatible type for each column."""
    value = F.col("value")
    value_type = (
        when(value.isNull(), "empty")
        .when(value.rlike(INTEGER_PATTERN), "whole")
        .when(value.rlike(NUMBER_PATTERN), "number")
        .otherwise("text")
    )
    type_counts_df = (
        split_records(records_df)
        .filter("is_valid")
        .select(posexplode(array(*ORDER_FIELDS)).alias("position", "value"))
        .groupBy((F.col("position") + 1).alias("column_no"), value_type.alias("kind"))
        .count()
    )
    columns_df = create_literal_df(
        records_df.sparkSession,
        (
            {
                "column_no": column_no,
                "raw_name": header,
                "clean_name": clean_name(header),
            }
            for column_no, header in enumerate(ORDER_HEADERS, start=1)
        ),
        "column_no bigint, raw_name string, clean_name string",
    )
    count_exprs = [
        F.sum(when(F.col("kind") == name, F.col("count")).otherwise(0)).alias(
            f"{name}_count"
        )
        for name in ("empty", "whole", "number", "text")
    ]
    inferred_type = (
        when(F.col("text_count") > 0, "string")
        .when(F.col("number_count") > 0, "double")
        .when(F.col("whole_count") > 0, "bigint")
        .otherwise("string")
    )
    stats_df = (
        columns_df.join(type_counts_df, "column_no", "left")
        .groupBy(*columns_df.columns)
        .agg(*count_exprs)
    )
    return stats_df.withColumn("inferred_type", inferred_type)


@job
def csv_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer a sanitized name and a data type for each column of the depot order files, using all values."""
    return infer_column_types(read_source(spark, source_dir, "order_csv_records"))
