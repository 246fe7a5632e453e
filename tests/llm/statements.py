"""Helper for running the corpus operators' reference SQL in DuckDB."""

import duckdb

from quayside.specification import statements


def run_statement(statement_name: str, source_dir: str) -> list[tuple]:
    """Run the named SQL statement against the documents in ``source_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statements()[statement_name]).fetchall()
