"""Column expressions for matching, tokenizing and normalizing text."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
)
from pyspark.sql.types import StringType


def matches(text: Column, pattern: str) -> Column:
    """Check that the whole string matches. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def title_case(text: Column) -> Column:
    """Capitalize each alphanumeric sequence, so PEOPLE'S becomes People'S.

    Alias lists use this form as their key. Spark's `initcap` only splits words on spaces.
    """

    def capitalize(word: Column) -> Column:
        first = left(word, lit(1))
        # To stay idempotent, only map one letter to one letter. This excludes sharp s to SS, dotted
        # capital I to i plus a combining dot, and uppercase letters too new for the JVM to know.
        is_one_to_one = matches(concat(first, upper(first)), r"\p{L}{2}")
        initial = when(is_one_to_one, upper(first)).otherwise(first)
        return concat(initial, lower(translate(substr(word, lit(2)), "İ", "i")))

    tokens = regexp_extract_all(text, lit(r"(?s)[\p{L}\p{Nd}]+|."), 0)
    return array_join(transform(tokens, capitalize), "")


def strip_marker(text: Column, marker: str) -> Column:
    """Remove every occurrence of a literal marker."""
    return replace(text, lit(marker), lit(""))


def split_lines(text: Column) -> Column:
    """Split on line feeds, keeping empty lines to preserve line numbers."""
    return split(text, "\n")


def tokenize(text: Column) -> Column:
    """Split into tokens on Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def words(text: Column) -> Column:
    """Extract alphanumeric tokens in lowercase."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def as_identifier(text: Column) -> Column:
    """Sanitize text for table and directory names, adding a hash if needed to avoid collisions."""
    slug = left(regexp_replace(text, "[^a-z0-9]+", "_"), lit(40))
    digest = left(sha2(text, 256), lit(16))
    return when(matches(text, "[a-z0-9_]{1,40}"), text).otherwise(
        concat_ws("_", slug, digest)
    )


def _strip_diacritics(texts: pa.Array) -> pa.Array:
    def strip_accents(text: str) -> str:
        decomposed = unicodedata.normalize("NFKD", text)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )

    return pa.array(
        [text and strip_accents(text) for text in texts.to_pylist()], texts.type
    )


def fold(text: Column) -> Column:
    """Normalize text for comparison: strip accents, lowercase and collapse whitespace.

    Spark has no Unicode normalization, so this uses a Python UDF. Apply it to distinct names only.
    """
    unaccented = arrow_udf(_strip_diacritics, StringType())(text)
    return array_join(tokenize(lower(unaccented)), " ")
