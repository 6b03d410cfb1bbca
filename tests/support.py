"""Helpers for building small test tables and comparing Spark and DuckDB results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.sources.tables import TABLE_SCHEMAS

Rows = Iterable[Sequence | Mapping]

# Raised when a job evaluates a DataFrame returned by ``with_failing_tasks``.
InjectedFailure = SparkRuntimeException


def purchase(
    customer_id: int | None = 1,
    quantity: int | None = 1,
    price: str | None = "1",
    at: str | datetime | None = "2024-05-01 10:00",
    code: str | None = "A",
    invoice: str | None = "1",
    country: str | None = "Norland",
    detail: str | None = "mug",
) -> dict:
    """Build a purchase row with defaults, so tests only need to specify the relevant fields."""
    return {
        "invoice_number": invoice,
        "stock_code": code,
        "detail": detail,
        "quantity": quantity,
        "invoice_date": datetime.fromisoformat(at) if isinstance(at, str) else at,
        "unit_price": None if price is None else Decimal(price),
        "customer_id": customer_id,
        "country": country,
    }


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all shop tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> None:
    """Write each file to its relative path under ``directory``, preserving line endings."""
    for relative_path, content in files.items():
        (directory / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (directory / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Append a partition that raises ``InjectedFailure`` when its rows are evaluated."""
    return df.union(
        df.repartition(1).where("assert_true(spark_partition_id() < 0) IS NULL")
    )


def list_data_files(directory: Path) -> set[Path]:
    """List data files recursively. Spark generates new file names on every write."""
    return {file.relative_to(directory) for file in directory.rglob("part-*")}


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(collect_rows(result), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{actual_rows[:20]} instead of {expected_rows[:20]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the shop tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))


def _row_sort_key(row: tuple) -> list:
    """Return a sort key that puts nulls last and uses floats only as tiebreakers."""
    keys = [(value is None, 0 if value is None else value) for value in row]
    return [
        (is_null, 0 if isinstance(value, float) else value) for is_null, value in keys
    ] + keys


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
