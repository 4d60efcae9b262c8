"""Extract ranking tables from page text whose layout is not known in advance.

Lines are normalized first: a tab precedes the first cell and replaces every wide gap, and any
other whitespace becomes a single space.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    format_string,
    get,
    last,
    lit,
    lower,
    map_filter,
    map_from_entries,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import matches, strip_marker
from tallyhouse.operators.columns import with_pushdown_barrier
from tallyhouse.operators.rankings import STRAY_MARKER, explode_page_lines

# Header pattern for each ranking column, in the default column order.
HEADER_PATTERNS = {
    "rank": r"rank|ranking|position|place|no\.|#",
    "country": "country|state|nation|economy|territory",
    "score": "score|index|value|points",
    "change": "(?:score )?(?:change|difference|trend)(?: in score)?",
}
_REQUIRED_ROLES = ["rank", "country", "score"]
_OTHER_ROLE = "other"
# A space-delimited line with more unknown words than this is treated as prose, not a header.
_MAX_OTHER_WORDS = 3
# A page that starts a ranking with fewer entries may be a sample or a table of contents.
_FEW_ENTRIES = 3

_RANK_PATTERN = r"=?\d{1,9}[.=]?"
_NUMBER_PATTERN = r"[+-]?\d+(?:[.,]\d+)*%?"
_VALUE_PATTERN = rf"{_NUMBER_PATTERN}|(?i:n/a|new)|-"
# Cell patterns, including the leading delimiter, for tab-delimited and whitespace-delimited
# lines. The change column is optional in the latter.
_TABBED_CELL_PATTERNS = {
    "rank": rf"\t({_RANK_PATTERN})",
    "country": r"\t(\p{L}[^\t]*)",
    "score": rf"\t({_VALUE_PATTERN})",
    "change": rf"\t({_VALUE_PATTERN})",
    _OTHER_ROLE: r"\t([^\t]+)",
}
# With a header, score and change cells are identified by position, regardless of content.
_CELL_PATTERNS_WITH_HEADER = _TABBED_CELL_PATTERNS | dict.fromkeys(
    ["score", "change"], _TABBED_CELL_PATTERNS[_OTHER_ROLE]
)
_WHITESPACE_CELL_PATTERNS = {
    "rank": rf"\s({_RANK_PATTERN})",
    "country": r"\s(\p{L}[^\d=]*?)",
    "score": rf"\s({_VALUE_PATTERN})",
    "change": rf"(?:\s({_VALUE_PATTERN}))?",
    _OTHER_ROLE: r"\s(\S+)",
}
_THREE_CELLS_PATTERN = r"(?:\t[^\t]+){3}"
_COMMA_THOUSANDS_PATTERN = r"[+-]?[1-9]\d{0,2}(?:,\d{3})+(?:\.\d+)?%?"


def _normalize_whitespace(line: Column) -> Column:
    text = translate(strip_marker(line, STRAY_MARKER), "−–|", "--\t")
    tabbed = regexp_replace(concat(lit("\t"), text), r"(?U)\s{2,}", "\t")
    return regexp_replace(
        regexp_replace(tabbed, r"(?U)\s\z", ""), r"(?U)[\s&&[^\t]]", " "
    )


def _get_column_role(name: Column) -> Column:
    roles = [
        when(matches(name, pattern), role) for role, pattern in HEADER_PATTERNS.items()
    ]
    return coalesce(*roles, name)


def _with_header(lines: DataFrame) -> DataFrame:
    """Add `heading`: the columns of a ranking header, empty for other headers, otherwise null.

    Known columns are identified by role and the rest by name. A header repeated by side-by-side
    tables is counted once.
    """
    line = lower("line")
    names = col("names")
    columns = col("columns")
    is_tabbed = line.rlike(_THREE_CELLS_PATTERN)
    pattern = when(is_tabbed, r"[^\t]+").otherwise(
        rf"(?:{HEADER_PATTERNS['change']})(?!\S)|\S+"
    )
    is_text_only = ~line.rlike(rf"\s(?:{_RANK_PATTERN}|{_VALUE_PATTERN})(?:\t|\z)")
    width = nullif(array_position(F.slice(names, 2, size(names)), names[0]), lit(0))
    unknown_count = size(array_except(columns, lit(list(HEADER_PATTERNS))))
    is_ranking = (size(array_except(lit(_REQUIRED_ROLES), columns)) == 0) & (
        is_tabbed | (unknown_count <= _MAX_OTHER_WORDS)
    )
    header = when(is_ranking, columns).when(is_tabbed & is_text_only, array())
    roles = when(
        is_text_only, transform(regexp_extract_all(line, pattern, 0), _get_column_role)
    )
    return (
        lines.withColumn("names", with_pushdown_barrier(roles))
        .withColumn(
            "columns", F.slice(names, 1, coalesce(width.cast("int"), size(names)))
        )
        .withColumn("heading", header)
        .drop("names", "columns")
    )


def _build_entry_pattern(patterns: Mapping[str, str]) -> Column:
    """Build the regex for one entry, with a capture group for each of the line's `columns`."""
    by_role = create_map(*[lit(part) for item in patterns.items() for part in item])
    parts = transform(
        "columns", lambda role: coalesce(by_role[role], lit(patterns[_OTHER_ROLE]))
    )
    return array_join(parts, "")


def _extract_entries(pattern: Column) -> Column:
    """Extract entries from a line that contains only entries, one per side-by-side table."""
    return regexp_extract_all(
        "line", format_string(r"\G%1$s(?=(?:%1$s)*\z)", pattern), 0
    )


def _extract_cells() -> Column:
    """Map an entry's column names to cell text. Duplicate names get a position suffix."""
    anchored_pattern = concat(lit(r"\A"), "pattern", lit(r"\z"))

    def extract_cell(name: Column, index: Column) -> Column:
        is_first = array_position("columns", name) == index + 1
        label = when(is_first, name).otherwise(concat_ws("#", name, index + 1))
        return struct(
            label, get(regexp_extract_all("entry", anchored_pattern, index + 1), 0)
        )

    return when(
        col("entry").isNotNull(), map_from_entries(transform("columns", extract_cell))
    )


def extract_ranking_tables(
    pages: DataFrame, *file_key: str, settle_commas: bool = False
) -> DataFrame:
    """Parse the `page_text` of each file's numbered pages into one row per ranking entry.

    A header defines the columns for subsequent lines, including on later pages; lines above it on
    its own page are skipped. Each entry has `line_no`, `table_no` (from the left), `rank`, `tied`,
    `country`, `score`, `change`, `change_in_percent`, and `other_cells` keyed by header name.
    `doubtful` flags entries that may not belong to the ranking.

    A comma before exactly three digits is a thousands separator; any other is a decimal separator.
    With `settle_commas`, one unambiguous decimal comma sets the format for the whole file.

    A line that looks like a table row but is not an entry is returned with `problem` and `line`.
    Prose, banners and footers are dropped.
    """
    by_file = Window.partitionBy(*file_key)
    by_page = Window.partitionBy(*file_key, "page_no")
    preceding = by_file.orderBy("page_no", "line_no")
    header = col("heading")
    cells = col("cells")
    ranking_header = last(when(size(header) > 0, header), ignorenulls=True).over(
        preceding
    )
    # The page on which the current table started, if that table is not a ranking.
    non_ranking_page = when(
        header.isNotNull(), array(when(size(header) == 0, col("page_no")))
    )
    is_non_ranking = col("alien_page").eqNullSafe(col("page_no"))
    tabbed_pattern = when(
        col("headed"), _build_entry_pattern(_CELL_PATTERNS_WITH_HEADER)
    ).otherwise(_build_entry_pattern(_TABBED_CELL_PATTERNS))
    pattern = when(
        size(_extract_entries(tabbed_pattern)) > 0, tabbed_pattern
    ).otherwise(_build_entry_pattern(_WHITESPACE_CELL_PATTERNS))
    exploded_entries = posexplode_outer(
        when(~is_non_ranking, _extract_entries(col("pattern")))
    )
    looks_like_row = col("line").rlike(
        rf"{_THREE_CELLS_PATTERN}|\A\t{_RANK_PATTERN}\s.*\d"
    )
    normalized_line = with_pushdown_barrier(_normalize_whitespace(col("line")))
    lines = explode_page_lines(pages, banner_lines=0).withColumn(
        "line", normalized_line
    )
    entries = (
        _with_header(lines.filter(col("line") != ""))
        .withColumns(
            {
                "headed": ranking_header.isNotNull(),
                "columns": coalesce(ranking_header, lit(list(HEADER_PATTERNS))),
                "alien_page": last(non_ranking_page, ignorenulls=True).over(preceding)[
                    0
                ],
                "heading_line": F.min(when(size(header) > 0, col("line_no"))).over(
                    by_page
                ),
            }
        )
        .filter(header.isNull() & (col("line_no") > zeroifnull("heading_line")))
        .withColumn("pattern", pattern)
        .select("*", exploded_entries.alias("place", "entry"))
        .filter(col("entry").isNotNull() | looks_like_row)
        .withColumn("cells", with_pushdown_barrier(_extract_cells()))
        .withColumn("rank", translate(cells["rank"], "=.", "").cast("int"))
    )

    def has_decimal_comma(text: Column) -> Column:
        return text.contains(",") & ~matches(text, _COMMA_THOUSANDS_PATTERN)

    def parse_number(text: Column) -> Column:
        any_decimal_comma = bool_or(
            has_decimal_comma(cells["score"]) | has_decimal_comma(cells["change"])
        )
        digits = translate(regexp_replace(text, r",(?=\d{3}(?!\d))", ""), ",%=", ".")
        if settle_commas:
            use_decimal_comma = any_decimal_comma.over(by_file) & text.contains(",")
            digits = when(use_decimal_comma, translate(text, ",.%=", ".")).otherwise(
                digits
            )
        return when(matches(text, f"=?{_NUMBER_PATTERN}"), digits.try_cast("double"))

    page_rank1_count, file_rank1_count = (
        count_if(col("rank") == 1).over(window) for window in (by_page, by_file)
    )
    is_short_first_page = (page_rank1_count > 0) & (
        count("entry").over(by_page) < _FEW_ENTRIES
    )
    # A line with only a number, a word and a number could also be a table of contents entry.
    is_unstructured = ~col("headed") & ~col("line").rlike(_THREE_CELLS_PATTERN)
    is_ambiguous = (
        is_short_first_page & (is_unstructured | (file_rank1_count > page_rank1_count))
        | col("alien_page").isNotNull()
    )
    reject_reason = when(is_non_ranking, "table is no ranking").otherwise(
        "line does not fit its table"
    )
    return entries.select(
        *pages.drop("page_text").columns,
        "line_no",
        (col("place") + 1).alias("table_no"),
        "rank",
        cells["rank"].contains("=").alias("tied"),
        translate(cells["country"], "\t", " ").alias("country"),
        parse_number(cells["score"]).alias("score"),
        parse_number(cells["change"]).alias("change"),
        cells["change"].endswith("%").eqNullSafe(True).alias("change_in_percent"),
        map_filter(cells, lambda name, _: ~name.isin(*HEADER_PATTERNS)).alias(
            "other_cells"
        ),
        is_ambiguous.alias("doubtful"),
        when(col("entry").isNull(), reject_reason).alias("problem"),
        "line",
    )
