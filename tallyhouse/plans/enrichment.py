"""Jobs that enrich a dataset with standard country codes and overwrite its tables.

If the dataset is not in the warehouse yet, it is loaded and enriched in one pass. The number of
matched rows is logged and recorded in each table's notes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tallyhouse.operators.columns import alias_columns, union_by_name, union_with_source
from tallyhouse.operators.rejects import accepted
from tallyhouse.plans import datasets
from tallyhouse.plans.manifest import Dataset, from_files, from_table
from tallyhouse.sinks.loading import MATCHED, load_and_read, read_dataset
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import Inputs

CODED_DATASETS = {
    "incidents": Dataset(
        datasets.INCIDENTS,
        [from_table("incidents", datasets.checked_incidents)],
        "country_txt",
    ),
    "rankings": Dataset(
        datasets.RANKINGS,
        [from_table("report_pages", datasets.checked_page_rankings)],
        "country",
    ),
    "cubes": Dataset(
        datasets.CUBES, [from_files("cube_blocks", datasets.storable_cubes)], "country"
    ),
    "feed": Dataset(
        datasets.FEED,
        [from_files("feed_responses", datasets.checked_feed)],
        "country",
        "name",
    ),
}


def _store_with_country_code(
    dataset: Dataset, inputs: Inputs, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(inputs.spark)
    existing_df = read_dataset(warehouse, dataset.target)
    source_df = (
        dataset.read_for_load(inputs)
        if existing_df is None
        else existing_df.drop("country_code")
    )
    enriched_df = inputs.codes.attach(
        source_df, dataset.country, dataset.match, MATCHED
    )
    if existing_df is not None:
        enriched_df = enriched_df.select(
            *dict.fromkeys([*existing_df.columns, *enriched_df.columns])
        )
    return load_and_read(warehouse, dataset.target, enriched_df)


def enrich_incidents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the incidents with country codes, matched by exact alias."""
    return _store_with_country_code(
        CODED_DATASETS["incidents"], Inputs(spark, data_dir), warehouse
    )


def enrich_rankings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each edition's ranking lines with country codes, matched by exact alias."""
    return _store_with_country_code(
        CODED_DATASETS["rankings"], Inputs(spark, data_dir), warehouse
    )


def enrich_cubes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the long-format series tables with country codes, matched by exact alias."""
    return _store_with_country_code(
        CODED_DATASETS["cubes"], Inputs(spark, data_dir), warehouse
    )


def enrich_feed_by_name(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the indicator feed with country codes, matched by canonical name rather than alias.

    Names that appear only in the alias table get no code and are reported by
    `unmatched_country_names`.
    """
    return _store_with_country_code(
        CODED_DATASETS["feed"], Inputs(spark, data_dir), warehouse
    )


def country_name_usage(inputs: Inputs) -> DataFrame:
    """Return the `row_count`, country code and match flag per source, table and `country`.

    Rows are aggregated by name first, so only distinct names are joined to the lookup table.
    """

    def count_by_country(dataset: Dataset) -> DataFrame:
        grouped = accepted(dataset.read(inputs)).groupBy(
            dataset.target.table_of_row(), dataset.country
        )
        counts_df = grouped.count().toDF("table_name", "country", "row_count")
        return inputs.codes.attach(counts_df, "country", dataset.match, MATCHED)

    return union_with_source(
        {
            source: count_by_country(dataset)
            for source, dataset in CODED_DATASETS.items()
        },
        "source",
    )


def enrich_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, rows with a matched country and rows with a code for each enriched table.

    `updated_rows` can exceed `coded_rows` because some matched names have no code.
    """
    tables = [
        table for dataset in CODED_DATASETS.values() for table in dataset.target.tables
    ]
    tables_df = spark.range(1).select(explode(lit(tables)).alias("table_name"))
    usage_df = country_name_usage(Inputs(spark, data_dir)).filter(
        col("table_name").isin(tables)
    )
    row_count = col("row_count")
    aggregations = {
        "total_rows": F.sum(row_count),
        "updated_rows": F.sum(when(col(MATCHED), row_count).otherwise(0)),
        "coded_rows": F.sum(
            when(col("country_code").isNotNull(), row_count).otherwise(0)
        ),
    }
    padded_df = union_by_name([usage_df, tables_df.withColumn("row_count", lit(0))])
    return padded_df.groupBy("table_name").agg(*alias_columns(aggregations))
