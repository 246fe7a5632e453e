import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, to_date

from quayside.defaults import RUN_AT
from quayside.plans.stream_refresh import refresh_stream
from quayside.schemas import COLUMN_TO_HEADER, ORDER_FIELDS
from quayside.sources.tables import read_order_lines
from quayside.specification import get_specification, build_standalone_sql
from quayside.storage import files, increments
from quayside.storage.warehouse import Warehouse
from quayside.streaming import (
    current_state,
    ingest,
    joins,
    maintenance,
    monitors,
    publish,
    reconciliation,
    rollups,
)
from quayside.streaming.messages import MESSAGE_FIELDS, decode
from quayside.streaming.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    resolve_order_topic,
    to_kafka_records,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.faults import Stopped, get_file_mtimes, fail_before_marker
from tests.made_up import line, make_message, write_sources, write_table

# Each consumer paired with the last table it commits, or one of the tables it commits concurrently.
CONSUMERS = [
    (ingest.stream_order_ingest, "orders"),
    (ingest.stream_dead_letters, "dead_letters"),
    (current_state.stream_unique_orders, "orders"),
    (current_state.stream_item_status_upsert, "items"),
    (rollups.stream_sales_windows, "totals"),
    (rollups.stream_delay_alerts, "totals"),
    (rollups.stream_customer_totals, "totals"),
    (joins.stream_order_enrichment, "orders"),
    (joins.stream_return_matching, "pairs"),
    (monitors.stream_late_messages, "late"),
    (monitors.stream_quality_monitor, "rejected"),
]


def make_uneven_micro_batches(messages):
    """Split messages into four micro-batches across batch boundaries; one partition lags and one stalls mid-batch."""
    split_offsets = {
        0: (130, 150, 400),
        1: (0, 0, 0),
        2: (40, 40, 40),
        3: (10, 20, 500),
    }
    micro_batches = [[], [], [], []]
    for msg in messages:
        micro_batches[
            sum(
                msg["topic_offset"] >= offset
                for offset in split_offsets[msg["topic_partition"]]
            )
        ].append(msg)
    return micro_batches


@pytest.mark.parametrize(("job", "table"), CONSUMERS)
def test_results_are_independent_of_batching_and_restarts(
    spark, lake, hostile_tables, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(increments, "FAN_IN", 2)
    source_path = tmp_path / "source"
    source_dir = write_sources(
        source_path, **hostile_tables | {"order_messages": [], "order_returns": []}
    )
    for batch_id, messages in enumerate(
        make_uneven_micro_batches(hostile_tables["order_messages"])
    ):
        write_table(source_path, "order_messages", messages, f"delivery-{batch_id}")
        write_table(
            source_path,
            "order_returns",
            hostile_tables["order_returns"][batch_id::4],
            f"delivery-{batch_id}",
        )
        if batch_id == 2:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                patch.setattr(
                    files, "write_marker", fail_before_marker(f"/{table}/_commits")
                )
                job(spark, source_dir, lake.root)
        else:
            job(spark, source_dir, lake.root)

    expected_sql = get_specification(job) or build_standalone_sql(
        "SELECT * FROM ingested_orders"
    )
    assert_matches_sql(
        job(spark, source_dir, lake.root).drop("stream_processed_at"),
        expected_sql,
        source_dir,
    )


def test_late_message_with_earlier_timestamp_replaces_order(spark, lake, tmp_path):
    def make_order_message(partition, sent_at, ordered_at, customer_id, sales):
        fields = {
            "order_date_dateorders": ordered_at,
            "order_customer_id": customer_id,
            "sales": sales,
        }
        return make_message(0, partition, sent_at, order_id=1, **fields)

    order_return = {
        "return_id": "r",
        "order_id": "1",
        "return_date": "2024-11-05",
        "refund_amount": Decimal(5),
    }
    initial_message = make_order_message(
        0, "2024-11-02T00:00", "11/1/2024 9:00", "a", 100
    )
    source_dir = write_sources(
        tmp_path, order_messages=[initial_message], order_returns=[order_return]
    )
    jobs = (
        rollups.stream_customer_totals,
        rollups.stream_sales_windows,
        joins.stream_return_matching,
    )
    assert [job(spark, source_dir, lake.root).count() for job in jobs] == [1, 1, 1]

    write_table(
        tmp_path,
        "order_messages",
        [make_order_message(1, "2024-11-01T00:00", "9/1/2024 8:14", "b", 7)],
        "late",
    )
    totals_df, windows_df, matches_df = (
        job(spark, source_dir, lake.root) for job in jobs
    )
    assert_rows(
        totals_df.select("customer_id", "total_orders", "sales_total"), [("b", 1, 7.0)]
    )
    assert_rows(windows_df, [(datetime(2024, 9, 1, 8), None, 1, 7.0, 7.0)])
    assert matches_df.isEmpty()


@pytest.mark.parametrize(
    ("other_sales", "expected"), [(None, (None, None)), (6.75, (6.75, 6.75))]
)
def test_replaced_message_is_fully_retracted_from_totals(
    spark, lake, tmp_path, other_sales, expected
):
    fields = {"order_customer_id": "a", "order_date_dateorders": "2024-11-01"}
    indexed_sales = enumerate([1e17, other_sales])
    messages = [
        make_message(i, 0, "2024-11-02T00:00", order_id=i, sales=sales, **fields)
        for i, sales in indexed_sales
    ]
    source_dir = write_sources(tmp_path, order_messages=messages)
    rollups.stream_customer_totals(spark, source_dir, lake.root)

    write_table(
        tmp_path,
        "order_messages",
        [make_message(0, 1, "2024-11-01T00:00", order_id=0, **fields)],
        "late",
    )
    totals_df = rollups.stream_customer_totals(spark, source_dir, lake.root)
    assert_rows(
        totals_df, [("a", 2, *expected, datetime(2024, 11, 1), datetime(2024, 11, 1))]
    )


@pytest.mark.parametrize(
    "job", [ingest.stream_order_ingest, monitors.stream_late_messages]
)
def test_rejects_out_of_order_offset(spark, lake, tmp_path, job):
    source_dir = write_sources(
        tmp_path,
        order_messages=[make_message(5, order_id=1), make_message(150, order_id=1)],
    )
    job(spark, source_dir, lake.root)
    write_table(tmp_path, "order_messages", [make_message(2, order_id=1)], "late")
    with pytest.raises(
        StreamingQueryException, match="Partition 0 delivered offset 2 after 150"
    ):
        job(spark, source_dir, lake.root)


@pytest.mark.parametrize(
    ("offsets", "deliveries"), [((2, 5, 150), 3), ((5, 150, 2), 1)]
)
def test_backlog_is_split_only_when_files_are_in_offset_order(
    lake, tmp_path, offsets, deliveries
):
    topic = FolderTopic(f"{tmp_path}/order_messages.parquet", max_bytes_per_trigger=1)
    for i, offset in enumerate(offsets):
        write_table(
            tmp_path, "order_messages", [make_message(offset, order_id=1)], str(offset)
        )
        os.utime(f"{topic.path}/{offset}.parquet", (i, 1000 + i))
    consumer = ingest.OrderIngest(lake, topic)
    assert_rows(consumer.catch_up().select("topic_offset"), [(2,), (150,)])
    assert consumer.orders.last_increment() + 1 == deliveries


def test_schema_evolution_loads_new_payload_fields_into_warehouse(
    spark, lake, tmp_path
):
    source_dir = write_sources(
        tmp_path, order_messages=[make_message(0, order_id=1, shipping_mode="Air")]
    )
    maintenance.stream_schema_evolution(spark, source_dir, lake.root)
    payload = (
        '{"Order Id": 2, "shipping mode": "Sea", "gift": true, "said": "true", "note": "true, or not", "gone": 1, '
        '"gone": null, "missing": NaN, "twice": "a", "twice": false, "tags": [1.5,{"x":true}], "": ""}'
    )
    write_table(
        tmp_path, "order_messages", [make_message(1) | {"payload": payload}], "later"
    )
    fields = {
        "shipping mode": "Sea",
        "gift": "True",
        "said": "true",
        "note": "true, or not",
        "twice": "False",
        "": "",
    }
    new_field_rows = [
        (0, 1, *field, "2", None)
        for field in (fields | {"tags": '[1.5,{"x":true}]'}).items()
    ]
    result_df = maintenance.stream_schema_evolution(spark, source_dir, lake.root)
    assert_rows(result_df, [(0, 0, None, None, "1", "Air"), *new_field_rows])


def test_reconciliation_stores_all_mismatched_items(spark, lake, tmp_path):
    lines = [
        line(i, order_item_id=item_id, sales=1.0) for i, item_id in enumerate("abc")
    ]
    messages = [
        make_message(i, order_item_id=item_id, sales=i + 1)
        for i, item_id in enumerate("abd")
    ]
    source_dir = write_sources(tmp_path, order_lines=lines, order_messages=messages)
    reconciliation.stream_batch_reconciliation(spark, source_dir, lake.root)
    assert_rows(
        lake.read("reports/differing_items").select(
            "order_item_id", "outcome", "file.sales", "topic.sales"
        ),
        [
            ("b", "different", 1.0, 2.0),
            ("c", "file_only", 1.0, None),
            ("d", "topic_only", None, 3.0),
        ],
    )


def test_running_consumer_processes_new_files(lake, tmp_path):
    write_table(tmp_path, "order_messages", [make_message(0, order_id=1)], "a")
    consumer = current_state.OrderDeduplicator(
        lake, FolderTopic(f"{tmp_path}/order_messages.parquet", 1)
    )
    query = consumer.start(every="50 milliseconds")
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "draft",
            "order_messages",
            [make_message(1, order_id="1"), make_message(2, order_id=2)],
            "b",
        )
        (tmp_path / "order_messages.parquet/b.parquet").hardlink_to(
            tmp_path / "draft/order_messages.parquet/b.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        consumer.result().select("order_id", "topic_offset"), [("1", 0), ("2", 2)]
    )


def test_long_running_consumer_receives_published_lines(spark, lake, tmp_path):
    source_dir = write_sources(
        tmp_path, order_lines=[line(i, order_id=str(i)) for i in range(5)]
    )
    topic = FolderTopic(lake.path("topic"))
    assert_rows(publish.publish_orders(spark, source_dir, topic, lake.root), [(5, 0)])
    with ThreadPoolExecutor() as pool:
        consumer_future = pool.submit(
            ingest.consume_orders, spark, topic, lake.root, "50 milliseconds"
        )
        while not (spark.streams.active or consumer_future.done()):
            time.sleep(0.05)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert_rows(
        consumer_future.result().select("order_id"), [(str(i),) for i in range(5)]
    )


def test_rejects_existing_tables_without_checkpoint(spark, lake, hostile):
    consumer = current_state.OrderDeduplicator(lake, resolve_order_topic(hostile))
    consumer.orders.append(0, spark.range(1))
    with pytest.raises(RuntimeError, match="no checkpoint"):
        consumer.start()


def test_union_of_split_outputs_matches_topic(spark, lake, hostile):
    topic = resolve_order_topic(hostile)
    splitter = ingest.DeadLetterSplitter(lake, topic)
    monitor = monitors.QualityMonitor(lake, topic)
    splitter.catch_up()
    monitor.catch_up()
    topic_df = topic.scan(spark)
    for outputs in (
        (splitter.decodable, splitter.dead_letters),
        (monitor.accepted, monitor.rejected, monitor.dead_letters),
    ):
        assert_rows(
            [
                row
                for table in outputs
                for row in table.read().select(*topic_df.columns).collect()
            ],
            topic_df,
        )


@pytest.fixture
def deliver(lake, hostile_tables, tmp_path):
    """Return a function that feeds the next of four micro-batches to the order consumer and returns the consumer."""
    consumer = ingest.OrderIngest(lake, resolve_order_topic(str(tmp_path)))
    pending_batches = enumerate(
        make_uneven_micro_batches(hostile_tables["order_messages"])
    )

    def ingest_next_batch():
        batch_id, messages = next(pending_batches)
        write_table(tmp_path, "order_messages", messages, f"delivery-{batch_id}")
        consumer.catch_up()
        return consumer

    return ingest_next_batch


def test_warehouse_loads_each_micro_batch_exactly_once(
    lake, hostile, deliver, tmp_path, monkeypatch
):
    warehouse = Warehouse(lake)
    table = deliver().orders
    first_load_count = maintenance.load_new_micro_batches(table, warehouse)
    first_load_mtimes = get_file_mtimes(
        tmp_path / "the lake/warehouse/raw_stream_orders/increment=0"
    )

    for _ in range(3):
        deliver()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "write_marker", fail_before_marker("_loads"))
        maintenance.load_new_micro_batches(table, warehouse)
    maintenance.compact_by_day(table)
    assert (
        first_load_count + maintenance.load_new_micro_batches(table, warehouse)
        == table.read().count()
    )
    assert maintenance.load_new_micro_batches(table, warehouse) == 0

    raw_df = warehouse.read(maintenance.RAW_STREAM_TABLE)
    assert {dtype for _, dtype in raw_df.dtypes} == {"string"} and set(
        MESSAGE_FIELDS
    ) < set(raw_df.columns)
    assert (
        first_load_mtimes
        and first_load_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    result_df = maintenance.stream_warehouse_load(lake.spark, str(tmp_path), lake.root)
    assert_matches_sql(
        result_df, build_standalone_sql("SELECT * FROM loaded_stream_orders"), hostile
    )


@pytest.mark.parametrize("target_file_bytes", [1, maintenance.TARGET_FILE_BYTES])
def test_compaction_preserves_rows(hostile, deliver, target_file_bytes):
    for _ in range(3):
        table = deliver().orders
    expected_rows = table.read().collect()
    files_before = dict(maintenance.compact_by_day(table, target_file_bytes).collect())
    files_after = dict(maintenance.compact_by_day(table, target_file_bytes).collect())
    assert_rows(table.read(), expected_rows)
    assert all(1 <= files_after[day] <= count for day, count in files_before.items())
    assert (max(files_after.values()) > 1) == (target_file_bytes == 1)

    audit_df = maintenance.audit_batches(deliver())
    assert_matches_sql(
        audit_df.drop("file_count", "byte_count"),
        build_standalone_sql("SELECT * FROM batch_accounts"),
        hostile,
    )
    assert all(
        (row.rows_written > 0) == (row.file_count > 0) == (row.byte_count > 0)
        for row in audit_df.collect()
    )


def test_compaction_rewrites_only_partitions_with_new_rows(spark, lake, tmp_path):
    days_dir = tmp_path / "the lake/streams/ingest/orders/days"
    for offset, day in enumerate([1, 2, 2, 2]):
        write_table(
            tmp_path,
            "order_messages",
            [make_message(offset, sent=f"2024-11-0{day}", order_id=offset)],
            str(offset),
        )
        stats_df = maintenance.stream_table_compaction(spark, str(tmp_path), lake.root)
        if not offset:
            first_day_mtimes = get_file_mtimes(days_dir / "day=2024-11-01")
    assert (
        first_day_mtimes
        and get_file_mtimes(days_dir / "day=2024-11-01") == first_day_mtimes
    )
    assert len(list(days_dir.glob("day=2024-11-02/*/*.parquet"))) == 2
    assert_rows(
        stats_df.select("row_count", "files_before", "files_after"),
        [(1, 1, 1), (3, 2, 1)],
    )


def test_published_messages_decode_to_source_lines(spark, lake, hostile):
    lines_df = read_order_lines(spark, hostile)
    metadata = {"kafka_ingested_at": RUN_AT.isoformat()}
    expected = {
        row.line_no: {key: row[name] for name, key in COLUMN_TO_HEADER.items()}
        | metadata
        for row in lines_df.collect()
    }
    published_rows = publish.stream_publish(spark, hostile, lake.root).collect()
    assert {row.line_no: json.loads(row.payload) for row in published_rows} == expected
    assert not any("\n" in row.payload for row in published_rows)

    topic_df = FolderTopic(lake.path(publish.TOPIC_FOLDER)).scan(spark)
    assert_rows(decode(topic_df).select(*ORDER_FIELDS), lines_df.select(*ORDER_FIELDS))


def test_publish_is_idempotent_and_accepts_large_lines(spark, lake, tmp_path):
    lines = [
        line(3, order_id="a"),
        line(8, order_id="b", product_description="x" * 17 * 2**20),
    ]
    source_dir = write_sources(
        tmp_path,
        order_lines=lines,
        send_failures=[{"line_no": 8, "error_text": "timed out"}],
    )
    publish.stream_publish(spark, source_dir, lake.root)
    write_table(tmp_path, "order_lines", [line(5, order_id="c")], "added")
    for run_at in (RUN_AT, RUN_AT, RUN_AT + timedelta(1)):
        assert_rows(
            publish.stream_publish(spark, source_dir, lake.root, run_at).select(
                "line_no"
            ),
            [(3,), (5,), (8,)],
        )
    replay_df = publish.send_failure_replay(spark, source_dir, lake.root)
    assert_rows(replay_df.select("outcome", "order_id"), [("republished", "b")])

    decoded_df = decode(
        FolderTopic(lake.path(publish.TOPIC_FOLDER)).scan(spark), ["order_id"]
    )
    expected = [
        (3, "a"),
        (8, "b"),
        (9, "c"),
        (10, "a"),
        (12, "c"),
        (15, "b"),
        (16, "b"),
    ]
    assert_rows(
        decoded_df.select("topic_partition", "topic_offset", "order_id"),
        [(0, *row) for row in expected],
    )


def test_rejected_line_is_dead_lettered_and_replayed_once(spark, lake, tmp_path):
    class SizeLimitedTopic(FolderTopic):
        refusal = KafkaTopic(
            "broker.example:9092", "orders", {"kafka.max.request.size": "3000"}
        ).refusal

    lines = [
        line(1, order_id="a"),
        line(2, order_id="b", product_description="x" * 5000),
    ]
    source_dir = write_sources(tmp_path, order_lines=lines)
    limited = SizeLimitedTopic(lake.path("topic"))
    unlimited = FolderTopic(lake.path("topic"))
    assert_rows(publish.publish_orders(spark, source_dir, limited, lake.root), [(1, 1)])

    [failure] = lake.append_table(publish.SEND_FAILURES_TABLE).read().collect()
    assert failure.line_no == 2 and "exceeds the limit of 3000" in failure.error_text
    replays = (
        publish.send_failure_replay(spark, source_dir, lake.root, topic=topic)
        for topic in (limited, *[unlimited] * 2)
    )
    outcomes = [
        replay_df.select("outcome", "failure_count").first() for replay_df in replays
    ]
    assert outcomes == [("refused", 1), ("republished", 1), ("republished", 1)]
    decoded_df = decode(unlimited.scan(spark), ["order_id"]).orderBy("topic_offset")
    assert [row.order_id for row in decoded_df.collect()] == ["a", "b"]


def test_each_csv_record_is_published_to_one_topic_exactly_once(spark, lake, tmp_path):
    # The second record is deliberately malformed.
    (tmp_path / "north.csv").write_text(
        "Order Id,Order City\n1,México\n2\n3,\n", "latin-1"
    )
    order_topic = FolderTopic(lake.path("orders"))
    dlq_topic = FolderTopic(lake.path("dead letters"))
    for _ in range(2):
        assert_rows(
            publish.publish_order_files(
                spark, f"{tmp_path}/north.csv", order_topic, dlq_topic
            ),
            [(2, 1)],
        )
    assert_rows(
        decode(order_topic.scan(spark)).select("order_id", "order_city"),
        [("1", "México"), ("3", None)],
    )
    [dead_letter] = (json.loads(row.payload) for row in dlq_topic.scan(spark).collect())
    assert dead_letter.pop("error") and dead_letter == {
        "file_name": "north.csv",
        "index": 1,
    }

    unreachable_topic = KafkaTopic("", "orders")
    failure_topic = FolderTopic(lake.path("refused"))
    assert_rows(
        publish.publish_order_files(
            spark, f"{tmp_path}/north.csv", unreachable_topic, failure_topic
        ),
        [(0, 3)],
    )
    assert (
        failure_topic.scan(spark).filter("payload LIKE '%The send failed%'").count()
        == 2
    )


def test_stream_refresh_counts_each_run_once_across_failures_and_reruns(
    spark, lake, tmp_path, monkeypatch
):
    file_dates = {
        40: "2024-01-01",
        30: "2024-01-01",
        20: "2024-01-02",
        10: "2024-01-02",
        5: "2024-01-03",
    }
    source_dir = write_sources(
        tmp_path,
        order_lines=[
            line(n, day, order_id=str(n % 30)) for n, day in file_dates.items()
        ],
    )

    def run_refresh(day):
        return refresh_stream(
            spark,
            source_dir,
            FolderTopic(lake.path("topic")),
            lake.root,
            datetime(2024, 1, day),
        )

    run_refresh(1)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "write_marker", fail_before_marker("_loads"))
        run_refresh(2)
    assert_rows(run_refresh(2).drop("run_at"), [(2, 0, 0, 2), (2, 0, 1, 1)])
    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert (
        run_refresh(1).count() == run_refresh(2).count() == 2
        and get_file_mtimes(tmp_path) == mtimes_before_rerun
    )
    loaded_df = Warehouse(lake).read(maintenance.RAW_STREAM_TABLE)
    assert_rows(
        loaded_df.select("topic_offset", "order_id"),
        [("0", "0"), ("1", "10"), ("3", "20")],
    )


def test_kafka_records_convert_to_and_from_messages(spark):
    record = (
        3,
        41,
        datetime(2024, 11, 3, 6, 30, 0, 7, tzinfo=UTC),
        '{"é": 1}'.encode(),
    )
    messages_df = from_kafka_records(
        spark.createDataFrame(
            [record], "partition int, offset long, timestamp timestamp, value binary"
        )
    )
    assert_rows(messages_df, [(3, 41, datetime(2024, 11, 3, 6, 30, 0, 7), '{"é": 1}')])
    assert messages_df.select(to_date("sent_at")).first()[0] == date(2024, 11, 3)
    assert_rows(
        to_kafka_records(messages_df.withColumn("line_no", lit(9))),
        [('{"é": 1}', [("line_no", b"9")])],
    )
