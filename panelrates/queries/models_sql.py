"""DuckDB SQL equivalents of the split, encoding and additive model queries.

The linear models and random forests cannot be expressed in SQL.
"""

from panelrates.queries.common_sql import (
    ADDITIVE_STEPS,
    BANDS,
    PENALTY_GRID,
    build_additive_ctes,
    split,
    with_bands,
    with_continent,
)

_SPLIT = split("mortality_panel", "row_id")
_ALL_FOR_TRAINING = "(SELECT *, ln(1 + rate) AS rate_log, 'train' AS role FROM mortality_panel WHERE rate > -1)"
_COMPLETE_CASES = f"""(
    SELECT *, ln(1 + rate) AS rate_log FROM {with_bands(with_continent("mortality_panel"))}
    WHERE rate > -1 AND COLUMNS(['continent', 'population', 'country', 'sex', 'year', 'age', 'gdp_per_capita'])
        IS NOT NULL)"""
_EFFECTS = " UNION ALL ".join(
    f"SELECT {step}, '{term}', level::VARCHAR, n, effect FROM effects_{step}"
    for step, term in enumerate(ADDITIVE_STEPS, 1)
)

STRATIFIED_SPLIT = f"SELECT row_id, stratum, role FROM {_SPLIT}"

DESIGN_MATRIX = f"""
    WITH ranked AS (
        SELECT *, dense_rank() OVER (ORDER BY continent) - 1 AS nth_continent,
               dense_rank() OVER (ORDER BY country) - 1 AS nth_country,
               dense_rank() OVER (ORDER BY sex) - 1 AS nth_sex,
               dense_rank() OVER (ORDER BY list_position({BANDS}, age) NULLS LAST, age) - 1 AS nth_age
        FROM {_COMPLETE_CASES}),
    placed AS (
        SELECT *, max(nth_continent) OVER () + 1 AS population_at,
               population_at + max(nth_country) OVER () AS last_country_at,
               last_country_at + max(nth_sex) OVER () + 1 AS year_at,
               year_at + max(nth_age) OVER () + 1 AS gdp_at
        FROM ranked)
    SELECT row_id, rate_log, (gdp_at + 1)::INT AS width, nullif(nth_continent, 0)::INT AS continent_col,
           population::DOUBLE AS population, (population_at + nullif(nth_country, 0))::INT AS country_col,
           (last_country_at + nullif(nth_sex, 0))::INT AS sex_col, year::DOUBLE AS year,
           (year_at + nullif(nth_age, 0))::INT AS age_col, gdp_per_capita::DOUBLE AS gdp_per_capita
    FROM placed"""

TARGET_ORDER_ENCODE = f"""
    SELECT term, level, count(*) AS n, avg(rate_log) AS mean_label,
           row_number() OVER (PARTITION BY term ORDER BY round(avg(rate_log), 9), level)::INT AS position
    FROM {_COMPLETE_CASES} UNPIVOT (level FOR term IN (continent, country, sex, age)) GROUP BY term, level"""

ADDITIVE_EFFECTS_FIT = f"""
    WITH {build_additive_ctes(_ALL_FOR_TRAINING, "row_id", "[5]")}
    SELECT 0 AS step, 'mean' AS term, NULL::VARCHAR AS level, count(*) AS n, avg(rate_log) AS effect FROM step_0
    UNION ALL {_EFFECTS}"""

ADDITIVE_EFFECTS_PREDICT = f"""
    WITH {build_additive_ctes(_SPLIT, "row_id", "[5]")}
    SELECT row_id, rate_log, rate_log - residual AS prediction, n_unseen FROM step_6 WHERE role = 'test'"""

HOLDOUT_PENALTY_SWEEP = f"""
    WITH {build_additive_ctes(_SPLIT, "row_id", PENALTY_GRID)},
    errors AS (
        SELECT penalty, sqrt(avg(residual ^ 2) FILTER (role = 'train')) AS train_rmse,
               sqrt(avg(residual ^ 2) FILTER (role = 'test')) AS test_rmse
        FROM (SELECT unnest({PENALTY_GRID}) AS penalty) LEFT JOIN step_6 USING (penalty) GROUP BY penalty)
    SELECT *, test_rmse IS NOT NULL AND row_number() OVER (ORDER BY round(test_rmse, 12), penalty) = 1 AS is_best
    FROM errors"""
