"""Column expressions that decode bytes as UTF-8, falling back to a legacy code page.

The encoding is detected per line, so the result does not depend on how a file is split, and files
concatenated from exports in both encodings decode correctly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    decode,
    encode,
    split,
    transform,
    translate,
    try_validate_utf8,
)

# Placeholder for an undecodable byte. Unicode reserves this character for internal use.
UNDECODABLE_CHAR = "\uffff"

# This encoding maps every byte to the code point with the same value.
_BYTE_CHARSET = "ISO-8859-1"


def _high_byte_chars(code_page: str) -> str:
    """Return the characters that `code_page` assigns to bytes 128 to 255."""
    characters = "".join(
        bytes([byte]).decode(code_page, "replace") for byte in range(256)
    )
    if characters[:128] != bytes(range(128)).decode():
        raise ValueError(f"{code_page} is not a code page that extends ASCII")
    return characters[128:].replace("\ufffd", UNDECODABLE_CHAR)


def decode_line(raw: Column, code_page: str | None = None) -> Column:
    """Decode a line as UTF-8, falling back to a single-byte `code_page` such as cp1252.

    The fallback defaults to ASCII. Bytes that it does not define become `UNDECODABLE_CHAR`.
    """
    latin1_chars = bytes(range(128, 256)).decode(_BYTE_CHARSET)
    latin1_text = decode(raw.cast("binary"), _BYTE_CHARSET)
    translated = translate(
        latin1_text, latin1_chars, _high_byte_chars(code_page or "ascii")
    )
    return coalesce(try_validate_utf8(raw.cast("string")), translated)


def decode_text(raw: Column, code_page: str | None = None) -> Column:
    """Decode multiline text by applying `decode_line` to each line."""
    lines = split(decode(raw.cast("binary"), _BYTE_CHARSET), "\n")
    decoded = transform(
        lines, lambda line: decode_line(encode(line, _BYTE_CHARSET), code_page)
    )
    return coalesce(try_validate_utf8(raw.cast("string")), array_join(decoded, "\n"))
