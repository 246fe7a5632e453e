"""Check each job's output against its SQL specification."""

import json
from contextlib import suppress

import pytest

from quayside.jobs import discover_jobs
from quayside.session import map_in_parallel
from quayside.specification import get_specification, build_standalone_sql
from quayside.streaming.maintenance import stream_schema_evolution
from tests.comparison import query_rows, assert_matches_sql, assert_rows

SPECIFIED_JOBS = {
    name: job for name, job in discover_jobs().items() if get_specification(job)
}

# Jobs with nondeterministic columns, which depend on the clock or the file layout.
# Maps job name to (SQL specification name for the remaining columns, nondeterministic columns).
PARTLY_SPECIFIED_JOBS = {
    "stream_publish": ("published_lines", ["payload"]),
    "stream_order_ingest": ("ingested_orders", ["stream_processed_at"]),
    "stream_sink_audit": ("batch_accounts", ["file_count", "byte_count"]),
    "stream_table_compaction": ("stream_table_days", ["files_before", "files_after"]),
    "stream_warehouse_load": ("loaded_stream_orders", []),
}


@pytest.fixture
def on_every_source(spark, sample, hostile, empty):
    """Return a function that runs a check on the `sample`, `hostile` and `empty` datasets in parallel."""
    return lambda check: map_in_parallel(spark, check, [sample, hostile, empty])


@pytest.mark.parametrize("name", SPECIFIED_JOBS)
def test_job_output_matches_specification(spark, on_every_source, name):
    job = SPECIFIED_JOBS[name]
    on_every_source(
        lambda source_dir: assert_matches_sql(
            job(spark, source_dir), get_specification(job), source_dir
        )
    )


@pytest.mark.parametrize("name", PARTLY_SPECIFIED_JOBS)
def test_deterministic_columns_match_specification(spark, on_every_source, name):
    job, (spec_name, nondeterministic_columns) = (
        discover_jobs()[name],
        PARTLY_SPECIFIED_JOBS[name],
    )

    def check_output(source_dir):
        result_df = job(spark, source_dir)
        assert_matches_sql(
            result_df.drop(*nondeterministic_columns),
            build_standalone_sql(f"SELECT * FROM {spec_name}"),
            source_dir,
        )
        assert all(
            None not in row
            for row in result_df.select(*nondeterministic_columns).collect()
        )

    on_every_source(check_output)


def test_extra_fields_match_specification_ignoring_number_formatting(
    spark, on_every_source
):
    def normalize_json(row):
        with suppress(TypeError, ValueError):
            return *row[:3], json.dumps(json.loads(row[3])), *row[4:]
        return row

    def check_output(source_dir):
        actual = stream_schema_evolution(spark, source_dir).collect()
        expected = query_rows("FROM extra_message_fields", source_dir)
        assert_rows(map(normalize_json, actual), map(normalize_json, expected))

    on_every_source(check_output)
