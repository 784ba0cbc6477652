"""DuckDB SQL equivalents of the exploratory queries."""

from panelrates.queries.common_sql import (
    BANDS,
    POOLED_RATE,
    TOTALS_AND_RATE,
    boxes,
    with_outlier_fences,
    with_bands,
    with_continent,
)

_BANDED = with_bands("mortality_panel")
_PLACED = with_continent("mortality_panel")


def _rank_levels(table: str, level: str, agg_expr: str, name: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY {name} NULLS LAST, {level} NULLS LAST)::INT AS position
    FROM (SELECT {level}, {agg_expr} AS {name} FROM {table} GROUP BY {level})"""


TOP_COUNTRIES_BY_RATE = f"""
    SELECT *, rank() OVER (ORDER BY rate DESC)::INT AS rank
    FROM (SELECT country, {POOLED_RATE} AS rate FROM mortality_panel GROUP BY country)
    WHERE rate IS NOT NULL QUALIFY rank <= 25"""

COUNTRY_MEAN_RATE = """
    SELECT country, count(rate) AS n, avg(rate) AS mean_rate, round_even(avg(rate), 0)::BIGINT AS rounded_rate
    FROM mortality_panel WHERE country IN ('Kelvarra', 'Dravonic Federation') GROUP BY country"""

COVERAGE_BY_YEAR = """
    WITH years AS (SELECT year, count(*) AS n FROM mortality_panel GROUP BY year)
    SELECT *, year IS NOT NULL AND n = (SELECT min(n) FROM years WHERE year IS NOT NULL) AS is_thinnest
    FROM years"""

LEAST_COVERED_COUNTRIES = """
    SELECT country, count(*) AS n, rank() OVER (ORDER BY count(*))::INT AS rank
    FROM mortality_panel GROUP BY country QUALIFY rank <= 10"""

RATE_BY_CONTINENT = _rank_levels(_PLACED, "continent", POOLED_RATE, "rate")

MEAN_CASES_BY_CONTINENT = _rank_levels(_PLACED, "continent", "avg(cases)", "mean_cases")

RATE_BY_YEAR = f"SELECT year, {TOTALS_AND_RATE} FROM mortality_panel GROUP BY year"

RATE_BY_AGE = _rank_levels(_BANDED, "age", POOLED_RATE, "rate")

RATE_BY_SEX = _rank_levels("mortality_panel", "sex", POOLED_RATE, "rate")

RATE_BY_YEAR_SEX = (
    f"SELECT year, sex, {POOLED_RATE} AS rate FROM mortality_panel GROUP BY year, sex"
)

HIGH_RATE_COUNTRY_YEARS = f"""
    SELECT * FROM (SELECT country, year, {TOTALS_AND_RATE} FROM mortality_panel GROUP BY country, year)
    WHERE rate > 48"""

CONTINENT_RATE_SPREAD = boxes(
    f"(SELECT continent, avg(rate) AS rate FROM {_PLACED} GROUP BY continent, country)",
    "continent",
)

YEAR_RATE_SPREAD = boxes(
    f"(SELECT year, {POOLED_RATE} AS rate FROM mortality_panel GROUP BY year, country)",
    "year",
)

AGE_RATE_SPREAD = f"""
    SELECT age, list_position({BANDS}, age)::INT AS position, * EXCLUDE (age)
    FROM ({boxes(f"(SELECT age, {POOLED_RATE} AS rate FROM {_BANDED} GROUP BY age, country)", "age")})"""

_CHART_POINTS = f"""(
    SELECT 'continent' AS chart, continent AS level, country, avg(rate) AS rate FROM {_PLACED} GROUP BY ALL
    UNION ALL SELECT 'year', year::VARCHAR, country, {POOLED_RATE} FROM mortality_panel GROUP BY ALL
    UNION ALL SELECT 'age', age, country, {POOLED_RATE} FROM {_BANDED} GROUP BY ALL)"""

SPREAD_OUTLIER_COUNTRIES = f"""
    SELECT chart, level, country, rate, lower_fence, upper_fence, if(rate < lower_fence, 'low', 'high') AS side
    FROM {with_outlier_fences(_CHART_POINTS, "chart, level")} WHERE is_outlier"""

CASES_VS_WEALTH = f"""
    SELECT country, continent, avg(cases) AS mean_cases, avg(gdp_per_capita) AS mean_gdp,
           coalesce(mean_cases > 2000, false) AS flagged
    FROM {_PLACED} GROUP BY country, continent"""

RATE_VS_POPULATION = f"""
    WITH years AS (
        SELECT country, {POOLED_RATE} AS rate, avg(population) AS pop FROM mortality_panel GROUP BY country, year),
    points AS (SELECT country, avg(rate) AS rate, sum(pop) AS pop FROM years GROUP BY country),
    line AS (
        SELECT regr_intercept(pop, rate) AS a, regr_slope(pop, rate) AS b FROM points
        WHERE pop IS NOT NULL HAVING count(DISTINCT rate) > 1)
    SELECT points.*, a + b * rate AS fitted, coalesce(rate > 35 OR pop > 400000000, false) AS flagged
    FROM points LEFT JOIN line ON true"""

RATE_VS_WEALTH = f"""
    WITH points AS (
        SELECT country, avg(gdp_per_capita) AS gdp, {POOLED_RATE} AS rate, sum(population)::BIGINT AS pop
        FROM mortality_panel GROUP BY country),
    line AS (
        SELECT regr_intercept(rate, gdp) AS a, regr_slope(rate, gdp) AS b FROM points
        WHERE rate IS NOT NULL HAVING count(DISTINCT gdp) > 1)
    SELECT points.*, a + b * gdp AS fitted, coalesce(gdp > 64000 OR rate > 40, false) AS flagged,
           row_number() OVER (ORDER BY gdp DESC NULLS LAST, country NULLS LAST)::INT AS position
    FROM points LEFT JOIN line ON true"""

AGE_STANDARDISED_RATES = f"""
    WITH bands AS (
        SELECT country, year, {TOTALS_AND_RATE},
               [17.29, 16.69, 15.54, 25.15, 13.44, 3.065][list_position({BANDS}, age)]::DOUBLE AS weight
        FROM {_BANDED} WHERE age IN {BANDS} AND cases IS NOT NULL AND population IS NOT NULL
        GROUP BY country, year, age)
    SELECT country, year, count(rate)::INT AS n_bands, {POOLED_RATE} AS crude_rate,
           CASE WHEN n_bands = 6 THEN sum(weight * rate) / sum(weight) END AS standardised_rate
    FROM bands GROUP BY country, year"""

STANDARDISED_COUNTRY_RATIOS = f"""
    SELECT country, sum(cases)::BIGINT AS observed, sum(population * risk) AS expected,
           observed / nullif(expected, 0) AS ratio
    FROM (SELECT *, sum(cases) OVER stratum / sum(population) OVER stratum AS risk FROM {_BANDED}
          WHERE year IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND cases >= 0 AND population > 0
          WINDOW stratum AS (PARTITION BY year, sex, age))
    GROUP BY country"""

RATE_TURNING_POINTS = f"""
    WITH years AS (SELECT country, year, {POOLED_RATE} AS rate FROM mortality_panel GROUP BY country, year),
    peaks AS (
        SELECT *, arg_min(year, (-round(rate, 9), year)) OVER (PARTITION BY country) AS peak_year
        FROM years WHERE year IS NOT NULL AND rate IS NOT NULL)
    SELECT country, peak_year, count(*) AS n_years, max(rate) AS peak_rate,
           CASE WHEN min(year) < peak_year THEN regr_slope(rate, year) FILTER (year <= peak_year) END AS slope_before,
           CASE WHEN max(year) > peak_year THEN regr_slope(rate, year) FILTER (year >= peak_year) END AS slope_after
    FROM peaks GROUP BY country, peak_year"""

SEX_RATIO_BY_COUNTRY = f"""
    SELECT country, max(rate) FILTER (sex = 'male') AS male_rate, max(rate) FILTER (sex = 'female') AS female_rate,
           male_rate / nullif(female_rate, 0) AS ratio
    FROM (SELECT country, lower(sex) AS sex, {POOLED_RATE} AS rate FROM mortality_panel GROUP BY 1, 2)
    GROUP BY country"""
