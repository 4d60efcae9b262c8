"""Helpers for building small test inputs and comparing results."""

import io
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate an expression with `values` as column `x` and return the results in input order."""
    df = frame(spark, f"place int, x {data_type}", enumerate(values))
    return [value for _, value in sorted(df.select("place", expression).collect())]


def stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect(data_dir: str | Path):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _normalize_row(row: Sequence) -> tuple:
    return tuple("NaN!" if value != value else value for value in row)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(_normalize_row, rows))
    expected_counts = Counter(map(_normalize_row, expected))
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, lacking {missing[:3]}"
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(actual_df: DataFrame, connection, query: str) -> None:
    assert sorted(actual_df.columns) == sorted(connection.sql(query).columns)
    columns = ", ".join(f'"{name}"' for name in actual_df.columns)
    assert_rows(
        actual_df, connection.sql(f"SELECT {columns} FROM ({query})").fetchall()
    )


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write Parquet input tables with their declared schemas and return the directory."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_incidents(data_dir: Path, rows: Iterable[dict]) -> str:
    """Write incidents with only the columns the analyses read. IDs default to the row index."""
    string_columns = "country_txt region_txt city gname summary attacktype1_txt weaptype1_txt targtype1_txt"
    fields = [
        ("eventid", pa.int64()),
        ("iyear", pa.int64()),
        ("received_at", pa.timestamp("us")),
    ]
    fields += [("nkill", pa.float64()), ("nwound", pa.float64())]
    schema = pa.schema(
        [*fields, *((name, pa.string()) for name in string_columns.split())]
    )
    records = [{"eventid": n, "received_at": n, **row} for n, row in enumerate(rows)]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "incidents.parquet"
    )
    return str(data_dir)


def countries(**codes: str | None) -> list[tuple]:
    """Build country dimension rows from name=code pairs."""
    return [
        (n, "XX", name, name, code, None, 0)
        for n, (name, code) in enumerate(codes.items())
    ]


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def rows_scanned(df: DataFrame) -> int:
    """Execute a shuffle-free DataFrame and count the rows scanned after Parquet data skipping."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def group_by_label(rows: Iterable[Sequence]) -> list[list]:
    """Group (member, label) rows by label and return the sorted member lists."""
    members = defaultdict(list)
    for member, label in rows:
        members[label].append(member)
    return sorted(map(sorted, members.values()))


def reference_components(edges: Iterable[Sequence]) -> list[list]:
    """Return the connected components of an undirected graph in `group_by_label` format."""
    components = {}
    for a, b in edges:
        component_a = components.setdefault(a, [a])
        component_b = components.setdefault(b, [b])
        if component_a is not component_b:
            component_a += component_b
            components.update(dict.fromkeys(component_b, component_a))
    return group_by_label(
        (node, id(component)) for node, component in components.items()
    )


def failing_rows(df: DataFrame) -> DataFrame:
    """Replace the last column with an expression that raises an error when evaluated."""
    name, data_type = df.dtypes[-1]
    return df.withColumn(name, raise_error("failing on purpose").cast(data_type))
