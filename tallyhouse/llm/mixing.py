"""Sample a corpus to match target token proportions across several dimensions at once.

Token counts are aggregated for each combination (cell) of, say, source, language and topic.
Iterative proportional fitting (raking) then computes one factor for each value of each dimension.
A document's sampling probability is the product of its factors. The texts are shuffled only if a
dimension has too many values for its factors to be broadcast.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.llm.frames import quoted_columns, with_pushdown_barrier, lot
from tallyhouse.operators.joins import fits_broadcast, lookup_join
from tallyhouse.storage import cached, materialize, unique_name

log = logging.getLogger(__name__)

# A fit has converged when no value is off target by more than this fraction of all tokens.
TOLERANCE = 1e-7
_MAX_FACTOR = 1e9
_MAX_SWEEPS = 200


@dataclass(frozen=True)
class Margin:
    """One dimension of the mixture: its `value` expression and its target proportions.

    `weights` maps values to relative shares; unlisted values get zero weight. If it is omitted, a
    value's weight is its token count raised to `exponent`: 1 preserves the corpus distribution,
    and 0 makes it uniform. Null is treated as "".
    """

    value: Column
    weights: Mapping[str, float] | None = None
    exponent: float = 0.5

    @property
    def label(self) -> Column:
        return coalesce(self.value.cast("string"), lit(""))


@dataclass(frozen=True)
class Calibration:
    """Fitted sampling factors: one table per margin, with a `factor` for each corpus `value`.

    `sweeps` is the number of iterations. `miss` is the maximum absolute error against the targets
    in the last iteration, as a fraction of all tokens.
    """

    margins: Sequence[Margin]
    factors: Sequence[DataFrame]
    sweeps: int = 0
    miss: float = 0.0

    @property
    def converged(self) -> bool:
        return self.miss <= TOLERANCE

    def rated(self, docs: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add each row's sampling probability as `output_col`."""
        keys = [f"value_{unique_name()}" for _ in self.margins]
        labelled = docs.select(
            "*", *(m.label.alias(key) for m, key in zip(self.margins, keys))
        )
        joined, factors = _join_factors(labelled, keys, self.factors)
        probability = self._product([col(key) for key in keys], factors)
        return joined.withColumn(output_col, probability).select(
            *quoted_columns(docs.drop(output_col)), output_col
        )

    def _product(self, labels: list[Column], factors: list[Column]) -> Column:
        product = lit(1.0)
        for margin, label, factor in zip(self.margins, labels, factors):
            product *= coalesce(factor, lit(1.0))
            if margin.weights is not None:
                product *= label.isin(list(margin.weights)).cast("double")
        return least(product, lit(1.0))


def _join_factors(
    df: DataFrame, keys: Sequence[str], factor_tables: Sequence[DataFrame]
) -> tuple[DataFrame, list[Column]]:
    """Left join each key's factor table. Return the joined DataFrame and the factor columns."""
    for key, table in zip(keys, factor_tables):
        lookup = table.select("value", "factor").toDF(key, f"{key}_factor")
        df = lookup_join(df, lookup, [key], "left")
    return df, [col(f"{key}_factor") for key in keys]


def allocate_targets(
    weights: np.ndarray, supply: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` by weight, capping targets at `supply` and redistributing the excess."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        rate = (
            (budget - supply[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, supply, rate * weights)
        if (targets <= supply).all():
            return targets
        is_capped |= targets > supply


def rake(
    margin_codes: Sequence[np.ndarray],
    tokens: np.ndarray,
    targets: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], int, float]:
    """Fit factors whose products, capped at 1, downsample the cells' tokens to the targets.

    `margin_codes` holds, for each margin, the value index of every cell. The first margin is
    fitted last in each iteration, so it is matched most closely if the margins conflict. Cells at
    probability 1 cannot contribute more, so a value below its target has its factor raised enough
    for its uncapped cells to cover the shortfall. Also returns the iteration count and maximum
    error (`sweeps` and `miss` in `Calibration`).
    """
    factors = [np.ones(len(target)) for target in targets]
    for iteration in range(1, _MAX_SWEEPS + 1):
        max_error = 0.0
        for codes, target, factor in reversed(
            list(zip(margin_codes, targets, factors))
        ):
            product = prod(f[c] for f, c in zip(factors, margin_codes))
            expected = np.bincount(codes, tokens * np.minimum(1, product), len(target))
            uncapped = np.bincount(codes, tokens * product * (product < 1), len(target))
            adjustable = np.where(expected < target, uncapped, expected)
            step = np.divide(
                target - expected, adjustable, out=0.0 * target, where=adjustable > 0
            )
            factor *= 1 + step
            max_error = max(max_error, np.abs(expected - target).max() / tokens.sum())
        # Diverging factors mean the targets are infeasible, so more iterations would not help.
        if max_error <= TOLERANCE or max(f.max() for f in factors) > _MAX_FACTOR:
            break
    return factors, iteration, float(max_error)


def _fit_in_memory(
    cells: DataFrame, margins: Sequence[Margin], budget: float
) -> Calibration:
    table = cells.toArrow().sort_by(
        [(name, "ascending") for name in cells.columns[:-1]]
    )
    labels = [
        column.combine_chunks().dictionary_encode() for column in table.columns[:-1]
    ]
    margin_codes = [label.indices.to_numpy() for label in labels]
    tokens = table["tokens"].to_numpy()

    target_inputs = []
    for margin, label, codes in zip(margins, labels, margin_codes):
        supply = np.bincount(codes, tokens)
        if margin.weights is None:
            weights = np.power(
                supply, margin.exponent, out=np.zeros(len(supply)), where=supply > 0
            )
        else:
            weights = np.array(
                [margin.weights.get(v, 0.0) for v in label.dictionary.to_pylist()]
            )
        target_inputs.append((weights, supply))
    budget = min(
        budget, *(supply[weights > 0].sum() for weights, supply in target_inputs)
    )
    factors, *fit_stats = rake(
        margin_codes,
        tokens,
        [allocate_targets(*args, budget) for args in target_inputs],
    )
    factor_tables = [
        cells.sparkSession.createDataFrame(
            pa.table({"value": label.dictionary, "factor": factor})
        )
        for label, factor in zip(labels, factors)
    ]
    return Calibration(margins, factor_tables, *fit_stats)


def _compute_value_weights(
    cells: DataFrame, margin_col: str, margin: Margin
) -> DataFrame:
    values = cells.groupBy(col(margin_col).alias("value")).agg(
        F.sum("tokens").alias("supply")
    )
    if margin.weights is None:
        weight = when(col("supply") > 0, col("supply") ** margin.exponent)
        values = values.withColumn("weight", weight)
    else:
        weight_rows = [
            (value, float(weight)) for value, weight in margin.weights.items()
        ]
        weights = cells.sparkSession.createDataFrame(
            weight_rows, "value string, weight double"
        )
        values = values.join(weights, "value", "left")
    return materialize(values.fillna(0.0, ["weight"]), "mixture_values")


def _with_targets(values: DataFrame, budget: float) -> DataFrame:
    """Like `allocate_targets`, in Spark: raise tokens per unit weight until the budget is used."""
    supply = col("supply")
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = rate * weight > supply
        capped_tokens, uncapped_weight = values.agg(
            F.sum(when(is_capped, supply).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (budget - capped_tokens) / uncapped_weight <= rate:
            return values.select("value", least(supply, rate * weight).alias("target"))
        rate = (budget - capped_tokens) / uncapped_weight


def _fit_distributed(
    cells: DataFrame, margins: Sequence[Margin], budget: float, total_tokens: float
) -> Calibration:
    """Run the same fit as `_fit_in_memory` using joins. Only aggregates are collected."""
    margin_cols = cells.columns[:-1]
    target = col("target")
    expected = col("reached")
    value_tables = [
        _compute_value_weights(cells, name, margin)
        for name, margin in zip(margin_cols, margins)
    ]
    supplies = [
        df.filter("weight > 0").agg(F.sum("supply")).first()[0] or 0.0
        for df in value_tables
    ]
    budget = min(budget, *supplies)
    tables = [
        _with_targets(df, budget).withColumn("factor", lit(1.0)) for df in value_tables
    ]
    adjustable = when(expected < target, col("thinned")).otherwise(expected)
    new_factor = col("factor") * (
        1 + zeroifnull(try_divide(target - expected, adjustable))
    )
    for iteration in range(1, _MAX_SWEEPS + 1):
        for i, name in reversed(list(enumerate(margin_cols))):
            joined, factors = _join_factors(cells, margin_cols, tables)
            sampled_tokens = col("tokens") * least(prod(factors), lit(1.0))
            totals = joined.groupBy(col(name).alias("value")).agg(
                F.sum(sampled_tokens).alias("reached"),
                F.sum(when(prod(factors) < 1, sampled_tokens)).alias("thinned"),
            )
            fitted = tables[i].select("value", "target", "factor").join(totals, "value")
            tables[i] = materialize(
                fitted.withColumn("factor", new_factor), "mixture_factors"
            )
        all_factors = reduce(DataFrame.unionByName, tables)
        max_error, max_factor = all_factors.agg(
            F.max(F.abs(expected - target)) / total_tokens, F.max("factor")
        ).first()
        if max_error <= TOLERANCE or max_factor > _MAX_FACTOR:
            break
    return Calibration(
        margins,
        [table.select("value", "factor") for table in tables],
        iteration,
        max_error,
    )


def calibrate(
    docs: DataFrame, tokens: Column, margins: Sequence[Margin], keep_share: float = 0.5
) -> Calibration:
    """Fit sampling probabilities that keep `keep_share` of all tokens in the target proportions.

    Documents are never oversampled: a value with too few tokens for its share is kept in full, and
    the shortfall is redistributed to the others. Null and negative token counts are treated as 0.
    Every value, however rare, has its own target and factor. If there are too many combinations to
    broadcast, the fit runs on the executors. If the margins cannot all be met, a warning is logged
    and `converged` is False.
    """
    if not 0 < keep_share <= 1 or not margins:
        raise ValueError("keep_share must be in (0, 1], and there must be a margin")
    margin_cols = [f"margin_{i}" for i in range(len(margins))]
    cells = materialize(
        docs.select(
            *(m.label for m in margins), greatest(tokens, lit(0)).cast("double")
        )
        .toDF(*margin_cols, "tokens")
        .groupBy(*margin_cols)
        .agg(F.sum("tokens").alias("tokens")),
        "mixture_cells",
    )
    total_tokens = cells.agg(F.sum("tokens")).first()[0] or 0.0
    if not total_tokens:
        return Calibration([], [])
    if fits_broadcast(cells):
        fit = _fit_in_memory(cells, margins, keep_share * total_tokens)
    else:
        with cached(cells):
            fit = _fit_distributed(
                cells, margins, keep_share * total_tokens, total_tokens
            )
    if not fit.converged:
        log.warning(
            "after %d sweeps a margin is %.2g of all tokens off", fit.sweeps, fit.miss
        )
    return fit


def sample_by_probability(
    docs: DataFrame, probability: Column, seed: int = 0
) -> DataFrame:
    """Sample each row with its given probability.

    The pseudo-random value depends only on `doc_id` and `seed`, so reruns keep the same rows. Rows
    with the same id, including null, get the same value.
    """
    barrier_df, probability_col = with_pushdown_barrier(docs, probability)
    return barrier_df.filter(lot("doc_id", seed) < probability_col).select(
        *quoted_columns(docs)
    )


def sample_mixture(
    docs: DataFrame,
    tokens: Column,
    margins: Sequence[Margin],
    keep_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return a calibrated sample with the input schema; see `calibrate`, `sample_by_probability`.

    `docs` is scanned twice, plus once for each margin whose factor table is too large to broadcast.
    A corpus with no tokens is returned in full, and empty input returns no rows.
    """
    probability_col = f"probability_{unique_name()}"
    calibrated = calibrate(docs, tokens, margins, keep_share).rated(
        docs, probability_col
    )
    return sample_by_probability(calibrated, col(probability_col), seed).drop(
        probability_col
    )
