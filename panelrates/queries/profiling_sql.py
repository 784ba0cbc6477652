"""DuckDB SQL equivalents of the profiling queries."""

from itertools import combinations

from panelrates.queries.common_sql import (
    AGE_BAND,
    BANDS,
    FIELDS,
    boxes,
    with_outlier_fences,
    with_bands,
)

_TEXTS = ("country", "sex", "age", "country_year", "generation")
_NUMBERS = tuple(name for name in FIELDS if name not in _TEXTS)
_BANDED = with_bands("mortality_panel")


def _profile_column(position: int, name: str) -> str:
    numeric_expr, text_expr = ("NULL", name) if name in _TEXTS else (name, "NULL")
    return f"""
    SELECT '{name}' AS column_name, {position} AS position,
           CASE typeof(min({name})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(typeof(min({name}))) END AS data_type,
           count(*) AS n_rows, count({name}) AS n_filled,
           min({numeric_expr})::DOUBLE AS min_number, max({numeric_expr})::DOUBLE AS max_number,
           min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text
    FROM mortality_panel"""


TABLE_PROFILE = " UNION ALL ".join(
    _profile_column(position, name) for position, name in enumerate(FIELDS, 1)
)

DISTINCT_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_distinct FROM (SELECT DISTINCT {name} FROM mortality_panel)"
    for name in FIELDS
)

CATEGORY_LEVELS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS level, row_number() OVER (ORDER BY {name}) AS position
    FROM mortality_panel WHERE {name} IS NOT NULL GROUP BY {name}""" for name in _TEXTS)

MISSING_FRACTION = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing, avg(({name} IS NULL)::INT) AS fraction
    FROM mortality_panel""" for name in FIELDS)

RATE_HISTOGRAM = """
    WITH scale AS (
        SELECT (max(rate) - min(rate)) / 29 AS w,
               CASE WHEN w = 0 THEN min(rate) ELSE w / 2 + floor((min(rate) - w / 2) / w) * w END AS origin
        FROM mortality_panel),
    bins AS (
        SELECT range::INT AS bin, origin + bin * w AS lower_edge, lower_edge + w AS upper_edge, w
        FROM range(32), scale),
    placed AS (
        SELECT min(bin) AS bin FROM mortality_panel JOIN bins ON rate <= upper_edge + 1e-8 * w GROUP BY row_id)
    SELECT bin, lower_edge, upper_edge, (SELECT count(*) FROM placed WHERE placed.bin = bins.bin) AS n
    FROM bins WHERE bin <= (SELECT max(bin) FROM placed)"""

BOX_STATS = boxes("mortality_panel", "country")

BOX_OUTLIERS = f"""
    SELECT row_id, sex, age, rate, lower_fence, upper_fence FROM {with_outlier_fences(_BANDED, "sex, age")} WHERE is_outlier"""

TARGET_TRANSFORM_SKEWNESS = """
    WITH transforms(place, transform) AS (
        VALUES (1, 'none'), (2, 'square_root'), (3, 'cube_root'), (4, 'log_0.1'), (5, 'log_1'), (6, 'log_10')),
    transformed AS (
        SELECT place, transform,
               [rate, sqrt(rate), cbrt(rate), ln(rate + 0.1), ln(rate + 1), ln(rate + 10)][place] AS value
        FROM transforms LEFT JOIN (SELECT rate FROM mortality_panel WHERE rate >= 0) ON true),
    centred AS (SELECT *, value - avg(value) OVER (PARTITION BY place) AS deviation FROM transformed),
    moments AS (
        SELECT place, transform, count(value) AS n, avg(value) AS mean, sqrt(avg(deviation ^ 2)) AS sd,
               CASE WHEN min(value) < max(value) THEN avg(deviation ^ 3) / sd ^ 3 END AS skewness
        FROM centred GROUP BY place, transform)
    SELECT * EXCLUDE (place), skewness IS NOT NULL
           AND row_number() OVER (ORDER BY round(abs(skewness), 12) NULLS LAST, place) = 1 AS is_best
    FROM moments"""

FEATURE_CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM mortality_panel WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(_NUMBERS, 2)
)

CATEGORY_ASSOCIATIONS = " UNION ALL ".join(
    f"""(
    WITH pairs AS (SELECT {a} AS a, {b} AS b FROM {_BANDED} WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
    cells AS (
        SELECT a, b, coalesce(observed, 0) AS observed, n_a * n_b / (SELECT count(*) FROM pairs) AS expected
        FROM (SELECT a, count(*) AS n_a FROM pairs GROUP BY a)
        JOIN (SELECT b, count(*) AS n_b FROM pairs GROUP BY b) ON true
        LEFT JOIN (SELECT a, b, count(*) AS observed FROM pairs GROUP BY a, b) USING (a, b)),
    totals AS (
        SELECT coalesce(sum(observed), 0)::BIGINT AS n, least(count(DISTINCT a), count(DISTINCT b)) AS k,
               CASE WHEN k > 1 THEN sum((observed - expected) ^ 2 / expected) END AS chi_square
        FROM cells)
    SELECT '{a}' AS column_a, '{b}' AS column_b, n, chi_square, sqrt(chi_square / (n * (k - 1))) AS cramers_v
    FROM totals)""" for a, b in combinations(("country", "sex", "age", "generation"), 2)
)

PANEL_QUALITY_AUDIT = f"""
    SELECT country, count(*) AS n,
           count(*) FILTER (area_id IS NULL OR year IS NULL OR sex IS NULL OR age IS NULL) AS n_missing_key,
           count(*) FILTER (cases IS NULL OR population IS NULL OR rate IS NULL) AS n_missing_measure,
           count(*) FILTER (cases < 0 OR population < 0 OR rate < 0) AS n_negative,
           count(*) FILTER (population = 0) AS n_zero_population,
           count(*) FILTER (NOT list_contains({BANDS}, {AGE_BAND})) AS n_unknown_age,
           count(*) FILTER (population > 0 AND abs(rate - 100000 * cases::DOUBLE / population) > 0.006)
               AS n_rate_mismatch
    FROM mortality_panel GROUP BY country"""

PANEL_GRAIN_CHECK = """
    SELECT area_id, year, sex, age, count(*) AS n_rows, count(DISTINCT [cases, population]) AS n_versions,
           min(row_id) AS first_row_id, max(row_id) AS last_row_id
    FROM mortality_panel WHERE area_id IS NOT NULL AND year IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    GROUP BY area_id, year, sex, age HAVING count(*) > 1"""

INCOMPLETE_AREA_YEARS = f"""
    SELECT area_id, year, 12 - (count(DISTINCT (sex, age)) FILTER (
               sex IN ('female', 'male') AND list_contains({BANDS}, age) AND cases + population IS NOT NULL
           ))::INT AS n_missing_cells
    FROM {_BANDED} WHERE area_id IS NOT NULL AND year IS NOT NULL
    GROUP BY area_id, year HAVING n_missing_cells > 0"""

UNRESOLVED_COUNTRY_NAMES = """
    SELECT country,
           CASE count(pattern) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'no_continent' ELSE 'ambiguous' END AS problem,
           count(pattern) AS n_matches, n_rows
    FROM (SELECT country, count(*) AS n_rows FROM mortality_panel WHERE country IS NOT NULL GROUP BY country)
    LEFT JOIN country_patterns ON regexp_matches(country, pattern, 'i')
    GROUP BY country, n_rows HAVING count(pattern) <> 1 OR count(continent) = 0"""
