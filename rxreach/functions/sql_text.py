"""Helpers for building Spark SQL expression strings."""

import re
from collections.abc import Iterable


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | None) -> str:
    """Format a SQL literal. Strings with special characters are hex-encoded so escape settings cannot alter them."""
    if isinstance(value, str):
        return (
            f"'{value}'"
            if re.fullmatch(r"[\w ,./-]*", value)
            else f"string(X'{value.encode().hex()}')"
        )
    return "NULL" if value is None else str(value)


def all_of(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def first_true_index(conditions: Iterable[str]) -> str:
    """Build SQL for the 1-based index of the first true condition, or one past the last index if none is true."""
    branches = [
        f"WHEN {condition} THEN {index}L"
        for index, condition in enumerate(conditions, 1)
    ]
    return (
        f"CASE {' '.join(branches)} ELSE {len(branches) + 1}L END" if branches else "1L"
    )


def argmin_index(values: Iterable[str]) -> str:
    """Build SQL for the 1-based index of the minimum value. Ties resolve to the first occurrence."""
    array_expr = f"array({', '.join(values)})"
    return f"array_position({array_expr}, array_min({array_expr}))"
