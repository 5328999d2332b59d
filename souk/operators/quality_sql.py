"""Plain SQL (DuckDB dialect) for the quality checks, spelled out per declared rule.

The statements are generated once from the table specs: one SELECT per rule,
joined with UNION ALL.  Empty strings count as null, as the tables are read.
"""

from __future__ import annotations

from souk.sources.specs import OPERATIONAL, SPECS, TableSpec


def _text(c: str) -> str:
    return f"coalesce(nullif(CAST({c} AS VARCHAR), ''), '')"


def _row_key(spec: TableSpec) -> str:
    return " || '|' || ".join(_text(c) for c in spec.key_columns)


def _unique(spec: TableSpec) -> list[str]:
    out = []
    for cols in spec.keys:
        key = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        nonnull = " AND ".join(f"nullif(CAST({c} AS VARCHAR), '') IS NOT NULL" for c in cols)
        out.append(
            f"SELECT '{spec.name}' AS table_name, 'unique:{','.join(cols)}' AS rule, {key} AS key, "
            f"CAST(count(*) AS VARCHAR) AS detail FROM {spec.name} WHERE {nonnull} "
            f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
        )
    return out


def _references(spec: TableSpec) -> list[str]:
    return [
        f"SELECT DISTINCT '{spec.name}', 'ref:{col}->{parent}', {_row_key(spec)}, CAST({col} AS VARCHAR) "
        f"FROM {spec.name} c WHERE {col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
        for col, parent, pcol in spec.references
    ]


def _required(spec: TableSpec) -> list[str]:
    return [
        f"SELECT DISTINCT '{spec.name}', 'required:{c}', {_row_key(spec)}, CAST(NULL AS VARCHAR) "
        f"FROM {spec.name} WHERE nullif(CAST({c} AS VARCHAR), '') IS NULL"
        for c in spec.required
    ]


def _domains(spec: TableSpec) -> list[str]:
    out = [
        f"SELECT DISTINCT '{spec.name}', 'width:{c}', {_row_key(spec)}, CAST(strlen(CAST({c} AS VARCHAR)) AS VARCHAR) "
        f"FROM {spec.name} WHERE strlen(CAST({c} AS VARCHAR)) > {n}"
        for c, n in spec.text_bytes.items()
    ]
    out += [
        f"SELECT DISTINCT '{spec.name}', 'width:{c}', {_row_key(spec)}, CAST({c} AS VARCHAR) "
        f"FROM {spec.name} WHERE abs(round({c}, {s})) >= {10 ** (p - s)}"
        for c, (p, s) in spec.number_width.items()
    ]
    return out


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = _union([q for t in OPERATIONAL for q in _unique(SPECS[t])])
CHECK_REFERENCES_SQL = _union([q for t in OPERATIONAL for q in _references(SPECS[t])])
CHECK_REQUIRED_SQL = _union([q for t in OPERATIONAL for q in _required(SPECS[t])])
CHECK_DOMAINS_SQL = _union([q for t in OPERATIONAL for q in _domains(SPECS[t])])

DATA_QUALITY_REPORT_SQL = f"""
WITH v AS (
{CHECK_UNIQUE_SQL}
UNION ALL
{CHECK_REFERENCES_SQL}
UNION ALL
{CHECK_REQUIRED_SQL}
UNION ALL
{CHECK_DOMAINS_SQL}
)
SELECT table_name, rule, count(*) AS violations FROM v GROUP BY 1, 2"""
