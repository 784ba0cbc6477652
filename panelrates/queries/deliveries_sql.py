"""DuckDB SQL equivalents of the queries on raw CSV lines."""

from panelrates.queries.common_sql import (
    FIELDS,
    PENALTY_GRID,
    POOLED_RATE,
    build_additive_ctes,
    split,
    with_bands,
    with_continent,
)

_LINE = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(FIELDS))


def _parse_integer(text: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {data_type}) END"


def _parse_decimal(text: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


_NUMBERS = {
    "year": _parse_integer("texts[2]", "INT"),
    "cases": _parse_integer("texts[5]", "BIGINT"),
    "population": _parse_integer("texts[6]", "BIGINT"),
    "rate": _parse_decimal("texts[7]"),
    "hdi_for_year": _parse_decimal("texts[9]"),
    "gdp_for_year": _parse_integer("replace(texts[10], ',', '')", "BIGINT"),
    "gdp_per_capita": _parse_integer("texts[11]", "BIGINT"),
}
_TYPED = ", ".join(
    f"{_NUMBERS.get(name, f'texts[{i}]')} AS {name}" for i, name in enumerate(FIELDS, 1)
)
_FIRST_BAD = " ".join(
    f"WHEN texts[{FIELDS.index(name) + 1}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for name in _NUMBERS
)
_SPLIT_LINES = f"""(
    SELECT line_id, file_name, line_no, regexp_full_match(line_text, '{_LINE}') AS well_formed,
           list_transform([{", ".join(f"found.{name}" for name in FIELDS)}], lambda raw: nullif(nullif(
               CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ''), 'NA')) AS texts
    FROM (SELECT *, regexp_extract(line_text, '^{_LINE}$', {list(FIELDS)}) AS found
          FROM panel_csv_lines WHERE line_no <> 1 AND line_text <> ''))"""
_PARSED = f"(SELECT *, CASE {_FIRST_BAD} END AS bad_column FROM (SELECT *, {_TYPED} FROM {_SPLIT_LINES}))"
_ACCEPTED = f"accepted AS MATERIALIZED (SELECT * FROM {_PARSED} WHERE well_formed AND bad_column IS NULL)"
_PREPARED = with_bands(with_continent("accepted"))
_SECTIONS = " UNION ALL ".join(
    f"""
    SELECT '{section}' AS section, {level}::VARCHAR AS level, {sublevel}::VARCHAR AS sublevel, count(*) AS n,
           {POOLED_RATE} AS rate
    FROM prepared GROUP BY 2, 3"""
    for section, level, sublevel in [
        *(
            (name, name, "NULL")
            for name in ("continent", "country", "year", "age", "sex")
        ),
        ("year_sex", "year", "sex"),
    ]
)

VALIDATE_PANEL_CSV = f"""
    SELECT line_id, file_name, line_no, CASE WHEN well_formed THEN 'value' ELSE 'shape' END AS reason, bad_column
    FROM {_PARSED} WHERE NOT well_formed OR bad_column IS NOT NULL"""

CSV_TYPE_INFERENCE = f"""
    SELECT file_name, position, count(value) AS n_values, count(*) - count(value) AS n_missing,
           CASE count(value) WHEN 0 THEN 'unknown' WHEN count({_parse_integer("value", "INT")}) THEN 'integer'
                WHEN count({_parse_decimal("value")}) THEN 'double' ELSE 'text' END AS inferred_type
    FROM (SELECT file_name, unnest(range(1, 13))::INT AS position, unnest(texts) AS value
          FROM {_SPLIT_LINES} WHERE well_formed)
    GROUP BY file_name, position"""

LOAD_PANEL_CSV = f"WITH {_ACCEPTED} SELECT {', '.join(FIELDS)} FROM accepted"

EXPLORATION_REPORT = f"""
    WITH {_ACCEPTED}, prepared AS {_PREPARED}
    SELECT * FROM ({_SECTIONS})
    QUALIFY section <> 'country'
         OR (rate IS NOT NULL AND rank() OVER (PARTITION BY section ORDER BY rate DESC NULLS LAST) <= 25)"""

PREPARE_MODEL_INPUT = f"""
    WITH {_ACCEPTED}
    SELECT line_id, continent, country, year, sex, age, population, gdp_per_capita, rate, rate_log, role
    FROM {split(_PREPARED, "line_id")}"""

PENALTY_SWEEP_STUDY = f"""
    WITH {_ACCEPTED},
    kept AS (SELECT line_id, country, year, sex, age, gdp_per_capita, rate FROM accepted WHERE year <> 2016),
    {build_additive_ctes(split("kept", "line_id"), "line_id", PENALTY_GRID)}
    SELECT *, row_number() OVER (ORDER BY round(rmse, 12), penalty) = 1 AS is_best
    FROM (SELECT penalty, count(*) AS n, sqrt(avg(residual ^ 2)) AS rmse
          FROM step_6 WHERE role = 'train' GROUP BY penalty)"""
