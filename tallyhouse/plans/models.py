"""ML jobs on the incident data: attack type classification and country clustering."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.text import words
from tallyhouse.operators.bayes import fit_naive_bayes, predict_naive_bayes
from tallyhouse.operators.columns import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows, with_unique_id
from tallyhouse.plans.current import current_incidents, is_known
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import Journal, materialize, new_temp_path

log = logging.getLogger(__name__)

ATTACK_TYPE = "attacktype1_txt"
CATEGORICAL_FEATURES = ("weaptype1_txt", "targtype1_txt", "country_txt")

# Accept a clustering that leaves at most this fraction of the profiles' variance unexplained.
MAX_UNEXPLAINED_VARIANCE = 0.6
CLUSTERING_ATTEMPTS = 8


def _index_attack_types(incidents: DataFrame) -> DataFrame:
    """Assign each attack type a zero-based `label`, ordered by name."""
    types = number_rows(
        incidents.select(ATTACK_TYPE).distinct(), [col(ATTACK_TYPE)], "label"
    )
    return materialize(types.withColumn("label", col("label") - 1), "attack_types")


def _extract_feature_terms() -> Column:
    """Return the distinct summary tokens plus one term per categorical feature."""
    summary_terms = array_distinct(words(coalesce("summary", lit(""))))
    category_terms = [
        concat_ws("", lit(f"{name}="), name) for name in CATEGORICAL_FEATURES
    ]
    return concat(summary_terms, array(*category_terms)).alias("terms")


def train_attack_type_model(training_df: DataFrame) -> DataFrame:
    """Fit a naive Bayes classifier on labeled incidents and return its weights table."""
    return fit_naive_bayes(
        training_df.select(col(ATTACK_TYPE).alias("label"), _extract_feature_terms())
    )


def load_attack_type_model(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.parquet(f"{model_dir}/weights")


def predict_attack_types(model: DataFrame, incidents: DataFrame) -> DataFrame:
    """Score every row of raw incidents with a saved model."""
    given_type = col(ATTACK_TYPE).alias("given_type")
    features = materialize(
        with_unique_id(
            incidents.select("eventid", given_type, _extract_feature_terms())
        ),
        "evidence",
    )
    predictions = predict_naive_bayes(model, features, ["id"]).withColumnRenamed(
        "label", "predicted_type"
    )
    return features.join(predictions, "id").select(
        "eventid", "given_type", "predicted_type", "confidence"
    )


def attack_type_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_before: int = 2018,
) -> DataFrame:
    """Train on labeled incidents before `train_before` and predict the attack type of the rest.

    The model is saved in `model_dir`, which must not exist yet. Its accuracy on the newer,
    held-out labeled incidents is logged and saved alongside it.
    """
    columns = ["eventid", "iyear", ATTACK_TYPE, "summary", *CATEGORICAL_FEATURES]
    incidents = materialize(
        current_incidents(Inputs(spark, data_dir)).select(columns), "incidents"
    )
    is_training = (is_known(ATTACK_TYPE) & (col("iyear") < train_before)).eqNullSafe(
        True
    )
    model_dir = model_dir or new_temp_path(spark, "attack_type_model")
    train_attack_type_model(incidents.filter(is_training)).write.parquet(
        f"{model_dir}/weights"
    )
    model = load_attack_type_model(spark, model_dir)

    predictions = materialize(
        predict_attack_types(model, incidents.filter(~is_training)), "predictions"
    )
    is_correct = (col("predicted_type") == col("given_type")).cast("int")
    held_out_count, accuracy = (
        predictions.filter(is_known("given_type"))
        .agg(count("*"), avg(is_correct))
        .first()
    )
    Journal(spark, f"{model_dir}/evaluation").append(
        {"held_out": held_out_count, "accuracy": accuracy}
    )
    log.info(
        "%s: accuracy %s on %d held-out incidents", model_dir, accuracy, held_out_count
    )
    return predictions


def _fit_best_kmeans(
    profiles: DataFrame, num_clusters: int, total_sum_squares: float
) -> KMeansModel:
    """Return the best k-means restart; stop early once no cluster is empty and cost is low enough."""

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            num_clusters - sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        )

    models = []
    for seed in range(CLUSTERING_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=0.0, predictionCol="cluster"
        )
        models.append(kmeans.fit(profiles))
        if selection_key(models[-1]) <= (
            0,
            MAX_UNEXPLAINED_VARIANCE * total_sum_squares,
        ):
            break
    return min(models, key=selection_key)


def _to_sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from sorted (label, share) entries, via JSON to avoid a Python UDF."""
    fields = {"type": lit(0), "size": lit(size), "indices": entries["label"]}
    vector_struct = struct(
        *alias_columns(fields), entries["share"].alias("values")
    ).alias("vector")
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct)), schema)["vector"]


def _compute_centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each country's Euclidean distance to its cluster centroid as (country_code, distance).

    Only a country's own attack types are joined; each absent type contributes its squared mean.
    """
    clustered_shares = lookup_join(
        shares, assignments.select("country_code", "cluster"), ["country_code"]
    )
    sums = clustered_shares.groupBy("cluster", "label").agg(
        F.sum("share").alias("total")
    )
    centroids = lookup_join(sums, assignments.groupBy("cluster").count(), ["cluster"])
    centroids = materialize(
        centroids.selectExpr("cluster", "label", "total / count AS mean"), "means"
    )
    sum_squared_means = F.sum(col("mean") ** 2)
    absent_contribution = greatest(
        F.round(col("all_types") - col("own_types"), 14), lit(0.0)
    )
    return (
        clustered_shares.join(centroids, ["cluster", "label"])
        .groupBy("country_code", "cluster")
        .agg(
            expr("sum(pow(share - mean, 2)) AS apart"),
            sum_squared_means.alias("own_types"),
        )
        .join(
            centroids.groupBy("cluster").agg(sum_squared_means.alias("all_types")),
            "cluster",
        )
        .select(
            "country_code", sqrt(col("apart") + absent_contribution).alias("distance")
        )
    )


def country_peer_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster countries by attack type distribution, with each one's distance to its centroid.

    A country's profile is the share of each known type among its incidents, so it is independent
    of incident volume.
    """
    inputs = Inputs(spark, data_dir)
    labeled = current_incidents(inputs).filter(is_known(ATTACK_TYPE))
    with_country_code = inputs.codes.keep_coded(labeled, "country_txt")
    counts = materialize(
        with_country_code.groupBy("country_code", ATTACK_TYPE).count(), "type_counts"
    )
    totals = counts.groupBy("country_code").agg(F.sum("count").alias("incidents"))
    shares = lookup_join(counts, totals, ["country_code"])
    shares = shares.join(_index_attack_types(counts), ATTACK_TYPE)
    shares = materialize(
        shares.withColumn("share", expr("count / incidents")), "shares"
    )

    entries = sort_array(collect_list(struct("label", "share"))).alias("entries")
    profiles = shares.groupBy("country_code", "incidents").agg(entries)
    profiles = materialize(profiles.sortWithinPartitions("country_code"), "profiles")
    num_countries, num_distinct = profiles.agg(
        count("*"), count_distinct("entries")
    ).first()
    clustered = profiles.withColumn("cluster", lit(0))
    if min(num_clusters, num_distinct) > 1:
        sum_squares = F.sum(col("share") ** 2) - F.sum("share") ** 2 / num_countries
        by_type = shares.groupBy("label").agg(sum_squares.alias("spread"))
        num_types, total_sum_squares = by_type.agg(count("*"), F.sum("spread")).first()
        vectors = profiles.withColumn(
            "features", _to_sparse_vector(num_types, col("entries"))
        )
        clustered = _fit_best_kmeans(
            vectors, min(num_clusters, num_distinct), total_sum_squares
        ).transform(vectors)
    assignments = materialize(
        clustered.select("country_code", "incidents", "cluster"), "members"
    )
    return assignments.join(
        _compute_centroid_distances(shares, assignments), "country_code"
    )
