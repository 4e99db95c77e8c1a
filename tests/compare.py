"""Helpers for comparing job results with equivalent DuckDB SQL queries."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run SQL over the Parquet tables in ``data_dir`` and return the connection to fetch from."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection.execute(sql)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the plan is scalable and the schema and rows (in any order) match the query."""
    plan = get_physical_plan(result)
    assert [operator for operator in _UNSCALABLE_OPERATORS if operator in plan] == []
    expected = run_sql(sql, data_dir)
    columns = [
        (name, _SPARK_TYPES[str(dtype)]) for name, dtype, *_ in expected.description
    ]
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-13
) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    The tolerance allows for floating-point rounding error, but not a difference of a cent.
    """
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node: Any) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read``, ``shuffled`` and ``written`` by all Spark jobs in the block."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def get_next_stage_id() -> int:
        probe_rdd = spark.sparkContext.parallelize([0], 1)
        return probe_rdd.map(lambda _: TaskContext.get().stageId()).sum()

    first_stage_id = get_next_stage_id()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    # Spark evicts skipped stages from the status store first, and those processed no rows.
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    for stage_id in filter(get_stage_info, range(first_stage_id, get_next_stage_id())):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
        metrics.update(read=stage.inputRecords())


def job_name(value: Any) -> str:
    """Return a job's name as its pytest ID, or an empty string for other test parameters."""
    return getattr(value, "__name__", "")


def _values_match(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: Sequence) -> list:
    return [
        (0,) if value is None else (1,) if value != value else (2, value)
        for value in row
    ]
