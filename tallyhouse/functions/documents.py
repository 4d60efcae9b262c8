"""Column expressions for JSON documents.

Documents are parsed as variants for speed. Variants do not support duplicate keys or very large
values, so those documents are split with `array_elements_as_json` and parsed element by element.
Both parsers convert some numbers to doubles; `quote_json_numbers` prevents that precision loss.
"""

import json
import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    substr,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

_END_SENTINEL = "end of document"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Prefix that marks a quoted number. Unicode reserves its first character for internal use.
_NUMBER_MARKER = "\ufdd0#"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}


def _wrap_with_sentinel(body: Column) -> Column:
    """Wrap JSON in an array with a sentinel to catch trailing content that Spark would ignore."""
    return concat(lit("["), body, lit(f',"{_END_SENTINEL}"]'))


def parse_document(body: Column) -> Column:
    """Parse JSON once for `document_field`. Return null if invalid or beyond variant limits."""
    return try_parse_json(_wrap_with_sentinel(body))


def parse_json_as(text: Column, schema: str) -> Column:
    """Parse JSON of any size with `schema`. String fields accept any value as its JSON text."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def array_elements_as_json(array: Column) -> Column:
    """Split a JSON array of any size into each element's JSON text. Strings and nulls become null.

    `parse_json_as` unquotes strings, so a string containing JSON would be mistaken for that JSON.
    String elements are detected by parsing a copy of the array with every string emptied.
    """
    masked = parse_json_as(regexp_replace(array, _STRING, '""'), "array<string>")
    return zip_with(
        parse_json_as(array, "array<string>"), masked, lambda a, b: when(b != "", a)
    )


def exceeds_variant_limits(body: Column, document: Column) -> Column:
    """Check whether `body` is exactly one valid JSON value even though `document` is null."""
    trailing = F.slice(parse_json_as(_wrap_with_sentinel(body), "array<string>"), 2, 2)
    return when(document.isNull(), trailing == lit([_END_SENTINEL]))


def document_field(document: Column, path: str, schema: str) -> Column:
    """Extract `path` (such as `[1]` or `.values`) from a parsed document and cast it to `schema`.

    A field that does not match the schema becomes null without affecting other fields.
    """
    is_complete = try_variant_get(document, "$[1]", "string") == _END_SENTINEL
    return when(is_complete, try_variant_get(document, f"$[0]{path}", schema))


def quote_json_numbers(body: Column, key: str) -> Column:
    """Rewrite the numeric values of an alphabetic `key` as marked strings to preserve precision.

    A quote between a letter and a colon can only close a key, so string contents are never
    modified and the validity of the JSON is unchanged.
    """

    def quote_values(pattern: str) -> Column:
        return regexp_replace(
            body, rf'"{pattern}"\s*+:\s*+({_NUMBER})', f'"{key}":"{marker}$1"'
        )

    # Java is much faster on ASCII-only text and on patterns with a literal prefix.
    marker = json.dumps(_NUMBER_MARKER)[1:-1].replace("\\", "\\\\")
    key_regex = "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in key)
    escapes = sorted({f"\\u{ord(letter) >> 4:03x}" for letter in key})
    return when(
        reduce(or_, map(body.contains, escapes)), quote_values(key_regex)
    ).otherwise(quote_values(key))


def unquote_json_numbers(text: Column) -> Column:
    """Restore the numbers quoted by `quote_json_numbers`."""
    return regexp_replace(text, f'"{_NUMBER_MARKER}({_NUMBER})"', "$1")


def extract_number_text(value: Column) -> Column:
    """Return the original text of a number quoted by `quote_json_numbers`, otherwise null."""
    return when(
        value.startswith(_NUMBER_MARKER), substr(value, lit(len(_NUMBER_MARKER) + 1))
    )


def extract_field_text(value: Column) -> Column:
    """Like `extract_number_text`, but return non-numeric values unchanged."""
    return coalesce(extract_number_text(value), value)


def may_contain_any(body: Column, texts: Iterable[str]) -> Column:
    """Prefilter JSON for any of `texts`, with no false negatives. Much cheaper than parsing.

    ASCII letters, digits and spaces appear either literally or as ASCII-range Unicode escapes.
    """
    substrings = [max(re.findall("[A-Za-z0-9 ]*", text), key=len) for text in texts]
    return reduce(or_, [*map(body.contains, substrings), body.rlike(r"\\u00[2-7]")])
