"""Test helpers for building small source tables and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.cross_checks import cross_check_sql
from skyledger.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_FEED_ROW = {
    "file_name": "day.csv",
    "received_at": datetime(2024, 3, 2),
    "flight_date": "2024-03-01",
    "airline_code": "XA",
    "airline_name": "Xenon Air",
    "airline_country": "Xanadu",
    "origin_airport": "AAA",
    "destination_airport": "BBB",
    "departure_time": "08:00",
    "arrival_time": "10:00",
    "departure_delay_minutes": "5",
    "flight_duration_minutes": "120",
    "cancelled_flag": "0",
    "temperature": "20",
    "rainfall": "0",
    "wind_speed": "10",
    "visibility": "10",
    "weather_condition": "Clear",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `df.explain` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def collect_scan_metrics(df: DataFrame, table: str) -> Counter[str]:
    """Run a query and return the total `files` read and `rows` output by its scans of `table`."""
    df.collect()
    totals = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        nodes += [children.apply(n) for n in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "FileSourceScanExec" and f"/{table}/" in str(
            node.relation().location().rootPaths()
        ):
            metrics = node.metrics()
            totals.update(
                files=metrics.apply("numFiles").value(),
                rows=metrics.apply("numOutputRows").value(),
            )
    return totals


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a wall-clock datetime."""
    return datetime.fromisoformat(text)


def make_feed_row(src_order: int, **changes) -> dict:
    """Build a valid feed row with a flight number unique to `src_order`, overriding fields with `changes`."""
    return {
        **_DEFAULT_FEED_ROW,
        "src_order": src_order,
        "flight_number": f"XA{src_order}",
        **changes,
    }


def write_tables(output_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write all source tables as Parquet; omitted ones are empty. Rows are dicts or tuples of the leading columns."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        fields = [column.split() for column in schema_ddl.split(",")]
        schema = pa.schema(
            [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
        )
        rows = [
            r if isinstance(r, dict) else dict(zip(schema.names, r))
            for r in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_in_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the source tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def expected_rows(job: str, data_dir: str) -> list[tuple]:
    """Return a job's expected rows by running its cross-check SQL in DuckDB."""
    return run_in_duckdb(cross_check_sql(job), data_dir)[1]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in deterministic order, nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first and floats last, since floats may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return non_float_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
