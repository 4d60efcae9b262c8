import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc, desc

from tallyhouse.operators.numbering import number_rows, write_sorted
from tests.helpers import assert_rows


@pytest.fixture(autouse=True)
def several_files(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, settings, partitions
):
    settings("spark.sql.files.maxRecordsPerFile", 40)
    df = spark.range(300, numPartitions=partitions).selectExpr(
        "id % 3 AS part", "-id AS value"
    )
    expected = [(n % 3, -n, 100 - n // 3) for n in range(300)]
    assert_rows(number_rows(df, [asc("value")], within=["part"]), expected)


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), [asc("id")], "number").collect() == []


def test_write_sorted_orders_files_and_splits_skewed_key(spark, tmp_path):
    df = spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 5) AS value"
    )
    write_sorted(df, [desc("value")], str(tmp_path / "sorted"))
    paths = sorted((tmp_path / "sorted").glob("part-*"))
    values_per_file = [pq.read_table(path)["value"].to_pylist() for path in paths]
    assert sum(values_per_file, []) == sorted(
        (value for (value,) in df.collect()), reverse=True
    )
    assert max(map(len, values_per_file)) < 4000
