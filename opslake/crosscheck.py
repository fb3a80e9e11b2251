"""Hand-written DuckDB reference queries that compute the jobs' expected results from the raw tables.

A job's query is stored next to its module, in ``sql/<job>.sql``, and may use the views in ``sources/sql/``.
The queries favour readability over scalability and share no code with the jobs. The tests compare their results.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_TRIM = "trim({0}, ' ' || chr(9) || chr(10) || chr(13))"
_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
_TIME = r"\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?"

# Single-column macros available to the reference queries. They are expanded at load time, so each query
# depends only on the tables.
_MACROS = {
    "read_text": "nullif({0}, '')",
    "read_trim": f"nullif({_TRIM}, '')",
    "read_lower": "nullif(lower({0}), '')",
    "read_upper": "nullif(upper({0}), '')",
    "read_phone": "nullif(regexp_replace({0}, '[- ]', '', 'g'), '')",
    "read_finite": "if(isfinite({0}), {0}, NULL)",
    "read_number": f"try_cast(regexp_extract({_TRIM}, '^{_NUMBER}$') AS DOUBLE)",
    "read_fare": f"try_cast(regexp_extract({_TRIM}, '^[$]?({_NUMBER})$', 1) AS DOUBLE)",
    "read_whole": rf"try_cast(regexp_extract({_TRIM}, '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT)",
    "read_flag": f"CASE upper({_TRIM}) WHEN 'Y' THEN true WHEN 'N' THEN false END",
    "read_day": rf"""try_strptime(
        regexp_extract({_TRIM}, '^(\d\d\d\d-\d\d-\d\d|\d\d/\d\d/\d\d\d\d)$'), ['%Y-%m-%d', '%m/%d/%Y'])::DATE""",
    "read_time": rf"""try_cast(
        regexp_replace(regexp_extract({_TRIM}, '^{_TIME}$'), '(:\d\d:[\d.]+)$', '\1Z') AS TIMESTAMPTZ)""",
    "utc_day": "timezone('UTC', {0})::DATE",
    "utc_month": "date_trunc('month', timezone('UTC', {0}))::DATE",
    "utc_day_key": "strftime(timezone('UTC', {0}), '%Y%m%d')::INTEGER",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]+)\)")


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's self-contained reference query, or None if it has no SQL equivalent."""
    path = (
        Path(inspect.getfile(inspect.unwrap(job))).parent
        / "sql"
        / f"{job.__name__}.sql"
    )
    return expand_query(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_query(query: str) -> str:
    """Prepend the shared views as CTEs and expand macro calls."""
    statement = f"WITH {_load_view_definitions()}\nSELECT * FROM (\n{query}\n)"
    return _MACRO_CALL.sub(lambda match: _MACROS[match[1]].format(match[2]), statement)


@cache
def _load_view_definitions() -> str:
    files = sorted((Path(__file__).parent / "sources" / "sql").glob("*.sql"))
    return ",\n".join(file.read_text(encoding="utf-8") for file in files)
