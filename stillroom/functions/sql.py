"""Helpers for building SQL expressions."""

from collections.abc import Iterable


def name(column: str) -> str:
    """Quote a column name with backticks."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Return a string literal. Dollar signs are escaped because Spark substitutes ``${...}`` before parsing."""
    if value is None:
        return "string(NULL)"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array(values: Iterable[str | None]) -> str:
    """Return an ``array<string>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(text, values))}) AS array<string>)"


def integers(values: Iterable[int | None]) -> str:
    """Return an ``array<bigint>`` literal, which may be empty."""
    return f"CAST(array({', '.join('NULL' if value is None else f'{value}L' for value in values)}) AS array<bigint>)"


def double(value: float) -> str:
    """Return a double literal. Without the suffix, Spark would parse ``0.15`` as a decimal."""
    return f"{float(value)!r}D"


def is_finite(number: str) -> str:
    """Check whether a number is finite. NaN, which Spark orders above infinity, returns false; null returns null."""
    return f"(abs(double({number})) < double('Infinity'))"


def let(variable: str, value: str, body: str) -> str:
    """Bind ``variable`` to ``value`` in ``body``, so that ``value`` is evaluated once even if a lambda reuses it."""
    return f"transform(array({value}), {variable} -> {body})[0]"
