"""A naive Bayes classifier that stores its model as a DataFrame, for any number of labels and terms.

Each label's term frequencies are interpolated with the corpus frequencies (Jelinek-Mercer
smoothing). A term then has the same weight for every label it never occurred with, so each row only
needs to be joined to the labels seen with its terms.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage import materialize

# Sentinel term appended to every example, so its count is the number of examples per label.
_ANY = ""


def fit_naive_bayes(train_df: DataFrame, smoothing: float = 0.3) -> DataFrame:
    """Fit on (label, terms) rows and return one (term, label, weight, prior) row per observed pair.

    `smoothing` is the interpolation weight of the corpus frequencies. Terms must not be empty.
    """
    exploded_df = train_df.select(
        "label", explode(array_append("terms", _ANY)).alias("term")
    )
    counts = materialize(exploded_df.groupBy("term", "label").count(), "term_counts")
    is_real_term = col("term") != _ANY
    count_aggs = [
        F.sum(when(condition, col("count")))
        for condition in (~is_real_term, is_real_term)
    ]
    total_examples, total_terms = counts.agg(*count_aggs).first()
    if not total_examples:
        raise ValueError("there are no examples to learn from")
    label_stats = counts.groupBy("label").agg(
        count_aggs[0] / total_examples, count_aggs[1]
    )
    label_stats = label_stats.toDF("label", "prior", "label_terms")
    term_freqs = counts.groupBy("term").agg(
        (F.sum("count") / (total_terms or 1)).alias("overall")
    )
    pairs = lookup_join(
        lookup_join(counts.filter(is_real_term), label_stats, ["label"]),
        term_freqs,
        ["term"],
    )
    lift = (
        (1 - smoothing) / smoothing * col("count") / col("label_terms") / col("overall")
    )
    # A label that shares no terms with a row can only be predicted if it has the highest prior.
    majority_label = label_stats.orderBy(desc("prior"), "label").limit(1)
    return pairs.select("term", "label", log1p(lift).alias("weight"), "prior").union(
        majority_label.select(lit(_ANY), "label", lit(0.0), "prior")
    )


def predict_naive_bayes(model: DataFrame, df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each row's unique `keys`, the most likely `label` for its `terms`, and `confidence`.

    Unknown terms are ignored, and ties resolve to the smallest label. Both DataFrames should be
    materialized.
    """
    exploded_df = df.select(*keys, explode(array_append("terms", _ANY)).alias("term"))
    scores = (
        lookup_join(exploded_df, model, ["term"])
        .groupBy(*keys, "label", "prior")
        .agg(F.round(log("prior") + F.sum("weight"), 9).alias("score"))
        .withColumn("top", F.max("score").over(Window.partitionBy(*keys)))
    )
    unmatched_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max("top"))
    return scores.groupBy(*keys).agg(
        F.min(when(col("score") == col("top"), col("label"))).alias("label"),
        (1 / (F.sum(exp(col("score") - col("top"))) + unmatched_mass)).alias(
            "confidence"
        ),
    )
