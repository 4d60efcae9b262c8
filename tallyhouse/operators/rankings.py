"""Parse ranking tables (rank, country, score, change) from the text of report pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    greatest,
    lit,
    posexplode,
    size,
    when,
)

from tallyhouse.functions.text import matches, split_lines, strip_marker, tokenize
from tallyhouse.operators.columns import with_pushdown_barrier

# A ranking page starts with three banner lines. Text extraction also appends the index's
# abbreviation from the next heading to the last number before it.
BANNER_LINES = 3
STRAY_MARKER = "GTI"

RANK_PATTERN = r"\d{1,9}"
NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?"

RANKING_COLUMNS = ("gti_rank", "country", "gti_score", "changeinscore_yoy")
PARSED_STATUSES = ("ok", "multi_word")


def explode_page_lines(pages: DataFrame, banner_lines: int = BANNER_LINES) -> DataFrame:
    """Explode `page_text` into one (line_no, line) row per line, skipping the banner."""
    lines = posexplode(split_lines(col("page_text"))).alias("line_no", "line")
    return (
        pages.select("*", lines)
        .drop("page_text")
        .withColumn("line_no", col("line_no") + 1)
        .filter(col("line_no") > banner_lines)
    )


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Add a `tokens` column and drop blank lines."""
    tokens = with_pushdown_barrier(tokenize(col("line")))
    return lines.withColumn("tokens", tokens).filter(size("tokens") > 0)


def parse_ranking_lines(
    pages: DataFrame, banner_lines: int = BANNER_LINES, marker: str = STRAY_MARKER
) -> DataFrame:
    """Parse each non-blank line below the banner into a `status` and, if valid, ranking values.

    The status is 'ok' for four well-formed tokens, 'multi_word' when the country spans several,
    'short' for fewer than four and 'not_numeric' when rank, score or change is not a number.
    """
    token_count = size("tokens")
    rank = get("tokens", 0)
    score = get("tokens", token_count - 2)
    change = strip_marker(get("tokens", token_count - 1), marker)
    is_numeric = (
        matches(rank, RANK_PATTERN)
        & matches(score, NUMBER_PATTERN)
        & matches(change, NUMBER_PATTERN)
    )
    status = (
        when(token_count < 4, "short")
        .when(~is_numeric, "not_numeric")
        .when(token_count == 4, "ok")
        .otherwise("multi_word")
    )
    values = (
        rank.try_cast("int"),
        array_join(F.slice("tokens", 2, greatest(token_count - 3, lit(0))), " "),
        score.try_cast("double"),
        change.try_cast("double"),
    )
    is_parsed = col("status").isin(*PARSED_STATUSES)
    return (
        tokenize_lines(explode_page_lines(pages, banner_lines))
        .withColumn("status", with_pushdown_barrier(status))
        .withColumns(
            {
                name: when(is_parsed, value)
                for name, value in zip(RANKING_COLUMNS, values)
            }
        )
        .drop("tokens")
    )
