"""Comparisons of monetary amounts that avoid floating-point rounding errors."""

from collections.abc import Callable

# Leaves room to multiply by three two-digit rates within Spark's maximum decimal precision of 38.
_EXACT_TYPE = "decimal(26, 12)"


def compare_as_decimals(condition: Callable[..., str], *amounts: str) -> str:
    """Evaluate ``condition`` on the amounts cast to decimals, falling back to doubles on overflow."""
    decimal_condition = condition(
        *(f"try_cast({amount} AS {_EXACT_TYPE})" for amount in amounts)
    )
    return f"coalesce({decimal_condition}, {condition(*amounts)})"
