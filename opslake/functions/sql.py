"""SQL expression builders for literals, lookups and labelled conditions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

Constant = str | int | float | date | datetime | None


def literal(value: Constant) -> str:
    """Render a Python constant as a SQL literal. Floats become exact decimals, as in a hand-written query."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def literal_list(values: Iterable[Constant]) -> str:
    return ", ".join(map(literal, values))


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def is_in(value: str, allowed: Iterable[Constant]) -> str:
    return f"({value} IN ({literal_list(allowed)}))"


def map_value(value: str, mapping: Mapping[Constant, Constant]) -> str:
    """Look up ``value`` in a small constant mapping, returning null if there is no match."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {branches} END"


def struct_array(field_maps: Iterable[Mapping[str, str]]) -> str:
    """Build an array with one struct per mapping. Each must map the same field names to SQL expressions."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in fields.items())
        for fields in field_maps
    )
    return f"array({', '.join(f'named_struct({struct})' for struct in structs)})"


def labels(conditions: Mapping[str, str]) -> str:
    """Build an array with one element per condition: its label if true, otherwise null."""
    return f"array({_label_list(conditions)})"


def concat_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated labels of all true conditions, or null if none is true."""
    return f"nullif(concat_ws(',', {_label_list(conditions)}), '')"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def sum_if(value: str, condition: str) -> str:
    """Sum ``value`` over the rows matching ``condition``, returning zero if none match."""
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)"


def clip(value: str, low: int, high: int) -> str:
    return f"least(greatest({value}, {low}), {high})"


def _label_list(conditions: Mapping[str, str]) -> str:
    return ", ".join(
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
