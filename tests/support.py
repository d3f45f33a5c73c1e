"""Test helpers for building small inputs and comparing results."""

import csv
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schemas import FILES


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def files_frame(spark: SparkSession, bodies: dict[str, str]) -> DataFrame:
    return frame(
        spark,
        FILES,
        [{"file_name": name, "body": body} for name, body in bodies.items()],
    )


def with_unused_terms(lexicon: DataFrame) -> DataFrame:
    """Pad the lexicon with 150,000 terms that do not appear in any text."""
    unused_terms_df = lexicon.sparkSession.range(150_000).selectExpr(
        "concat('unused', id)", "0.5D"
    )
    return lexicon.union(unused_terms_df)


def rows_of(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def collect_sorted(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sorted_tuples(result.select(*(columns or result.columns)).toArrow())


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def csv_rows(path: Path | str) -> list[dict]:
    """Read a CSV file, or all part files in a directory, with Python's ``csv`` module."""
    path, rows = Path(path), []
    for part_path in sorted(path.glob("*.csv")) if path.is_dir() else [path]:
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def write_table(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def explain_plan(result: DataFrame) -> str:
    """Return the ``explain("formatted")`` plan without using stdout, which threads share."""
    sql_utils = result.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(result._jdf.queryExecution(), "formatted")


@contextmanager
def started_early(tasks: dict[str, Callable]) -> Iterator[dict[str, Future]]:
    """Run tasks in a thread pool. Queries on small tables mostly wait, so this saves minutes."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(task) for name, task in tasks.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def selected_names(request) -> list[str]:
    """Return the distinct ``name`` parameter values of the requesting module's selected tests."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    return list(
        {
            item.callspec.params["name"]: 0
            for item in module_items
            if "name" in item.fixturenames
        }
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        _sorted_tuples(actual), _sorted_tuples(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert actual.num_rows == expected.num_rows


def _normalize_type(column_type: pa.DataType) -> str:
    if pa.types.is_list(column_type):
        return f"list of {_normalize_type(column_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    def normalize_timestamp(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    sort_column_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )
    rows = (tuple(map(normalize_timestamp, row.values())) for row in table.to_pylist())
    return sorted(
        rows,
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_column_indices],
    )
