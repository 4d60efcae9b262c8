"""Fuzzy matching of names to known spellings without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
)


def _each(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _piece(text_col: str, num_segments: int, offset: Column) -> Column:
    """Extract segment `_piece_no`, using the bounds for a string of `_length` shifted by `offset`."""
    start, end = (
        floor(col("_length") * (col("_piece_no") + n) / num_segments) for n in (0, 1)
    )
    return when(start + offset >= 0, substr(text_col, start + offset + 1, end - start))


def join_by_edit_distance(
    names: DataFrame,
    name_col: str,
    candidates: DataFrame,
    candidate_col: str,
    max_edits: int,
) -> DataFrame:
    """Join rows whose strings are at most `max_edits` apart, adding their Levenshtein `distance`.

    Each candidate is split into `max_edits + 1` segments, so at least one is unedited and near its
    original position. Joining on the segments finds every match (Li et al., "Pass-Join", 2011).
    A pair is returned once per matching segment, so the result may contain duplicates.
    """
    num_segments = max_edits + 1
    segments = (
        candidates.withColumn("_length", length(candidate_col))
        .withColumn("_piece_no", _each(0, max_edits))
        .withColumn("_piece", _piece(candidate_col, num_segments, lit(0)))
    )
    shifted = [
        _piece(name_col, num_segments, lit(offset))
        for offset in range(-max_edits, max_edits + 1)
    ]
    probes = (
        names.withColumn("_length", _each(-max_edits, max_edits))
        .withColumn("_length", col("_length") + length(name_col))
        .withColumn("_piece_no", _each(0, max_edits))
        .withColumn("_piece", explode(array_distinct(array(*shifted))))
    )
    join_keys = ["_length", "_piece_no", "_piece"]
    return (
        probes.join(segments, join_keys)
        .drop(*join_keys)
        .withColumn("distance", levenshtein(name_col, candidate_col))
        .filter(col("distance") <= max_edits)
    )
