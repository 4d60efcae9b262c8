"""Quoting and escaping helpers for building SQL strings."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote an arbitrary column or table name for use in `F.col` and SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_in_list(values: Iterable[str]) -> str:
    """Format strings as a parenthesized list of literals for an IN clause."""
    return f"({', '.join(map(literal, values))})"
