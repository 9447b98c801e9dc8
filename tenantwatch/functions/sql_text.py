"""SQL text (DuckDB dialect) for the shared cleaning rules, built from the same lookups.

The reports keep reference SQL beside their Spark code to check it against
an independent engine; these builders give that SQL the exact rules of
:mod:`tenantwatch.functions.expressions`.
"""

from __future__ import annotations

from tenantwatch.functions import lookups as L


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def us_timestamp(x: str) -> str:
    """Strict MM/dd/yyyy hh:mm:ss AM|PM text to TIMESTAMP, else NULL."""
    pattern = "[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN try_strptime(upper({x}), '%m/%d/%Y %I:%M:%S %p') END)"


def iso_timestamp(x: str) -> str:
    """yyyy-MM-dd, T or a space, HH:mm:ss with optional fraction to TIMESTAMP, else NULL."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN try_cast(replace({x}, 'T', ' ') AS TIMESTAMP) END)"


def lenient_int(x: str) -> str:
    t = f"trim(CAST({x} AS VARCHAR))"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]*)?') "
        f"THEN try_cast(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) "
        f"WHEN regexp_full_match({t}, '[+-]?[.][0-9]+') THEN 0 END)"
    )


def pad_lot_key(x: str) -> str:
    return f"lpad(CAST({x} AS VARCHAR), {L.BBL_WIDTH}, '0')"


def category(x: str, normalize: bool = False) -> str:
    t = f"lower(trim({x}))" if normalize else x
    whens = " ".join(
        f"WHEN {t} IN ({', '.join(_quote(v) for v in types)}) THEN {_quote(cat)}"
        for cat, types in L.COMPLAINT_CATEGORIES.items()
    )
    return f"(CASE {whens} ELSE {_quote(L.DEFAULT_CATEGORY)} END)"


def known_type(x: str) -> str:
    values = ", ".join(_quote(v) for types in L.COMPLAINT_CATEGORIES.values() for v in types)
    return f"coalesce(lower(trim({x})) IN ({values}), false)"


def alias_map(t: str) -> str:
    whens = " ".join(f"WHEN {t} = {_quote(a)} THEN {_quote(n)}" for a, n in L.BOROUGH_ALIASES.items())
    return f"(CASE {whens} ELSE {t} END)"


def canonical_borough(x: str) -> str:
    return alias_map(x)


def clean_borough(x: str) -> str:
    return alias_map(f"trim(upper({x}))")


def normalized_borough(x: str, collapse: bool = True) -> str:
    t = f"upper(trim({x}))"
    if collapse:
        t = f"regexp_replace({t}, ' +', ' ', 'g')"
    m = alias_map(t)
    names = ", ".join(_quote(b) for b in L.BOROUGHS)
    return f"(CASE WHEN {m} IN ({names}) THEN {m} END)"


def collapsed_upper(x: str) -> str:
    return f"regexp_replace(upper(trim({x})), ' +', ' ', 'g')"


def landuse(x: str) -> str:
    whens = " ".join(f"WHEN {x} = {_quote(code)} THEN {_quote(label)}" for code, label in L.LANDUSE_LABELS.items())
    return f"(CASE {whens} ELSE {_quote(L.UNKNOWN)} END)"


def zip5(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(substr({x}, 1, 5), '[0-9]{{5}}') THEN substr({x}, 1, 5) END)"


def decimal_number(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN try_cast(trim({x}) AS DOUBLE) END)"
    )


def hours_between(a: str, b: str) -> str:
    return f"((epoch({b}) - epoch({a})) / 3600.0)"


def seconds_between(a: str, b: str) -> str:
    return f"(epoch({b}) - epoch({a}))"


def resolution_days(created: str, closed: str) -> str:
    return f"(CASE WHEN {closed} >= {created} THEN CAST(date_diff('day', CAST({created} AS DATE), CAST({closed} AS DATE)) AS INTEGER) END)"


def json_object(p: str) -> str:
    """True when the text is valid JSON and an object."""
    return f"(CASE WHEN coalesce(json_valid({p}), false) THEN json_type({p}) = 'OBJECT' ELSE false END)"


def json_field(p: str, name: str) -> str:
    return f"(CASE WHEN coalesce(json_valid({p}), false) THEN json_extract_string({p}, '$.\"{name}\"') END)"

