"""DuckDB SQL equivalents of the row-level queries."""

from panelrates.queries.common_sql import BANDS, with_bands, with_continent

_OBSERVATIONS = "SELECT row_id, area_id, country, year, sex, age, cases, population, rate FROM mortality_panel"
_IS_LISTED = "EXISTS (SELECT 1 FROM listed_rows WHERE listed_rows.row_id = mortality_panel.row_id)"
_PREFIXES = {
    "sex": "sex",
    "country": "country",
    "year": "year",
    "age": "age",
    "gdp_per_capita": "gdp",
}
_LEVEL_MEANS = ", ".join(
    f"avg(rate) OVER (PARTITION BY {name}) AS {prefix}_mean, count(rate) OVER (PARTITION BY {name}) AS {prefix}_n"
    for name, prefix in _PREFIXES.items()
)

COUNTRY_EXTRACT = (
    f"{_OBSERVATIONS} WHERE country IN ('Kelvarra', 'Dravonic Federation')"
)

TRIMMED_PANEL = (
    "SELECT * FROM mortality_panel WHERE year <> 2016 AND country <> 'Kelvarra'"
)

CLEAN_PANEL = f"""
    WITH names AS (
        SELECT country, min(country_name) AS standard
        FROM (SELECT DISTINCT country FROM mortality_panel)
        JOIN country_patterns ON regexp_matches(country, pattern, 'i')
        GROUP BY country HAVING count(*) = 1),
    tidied AS (
        SELECT panel.* REPLACE (
            coalesce(standard, country) AS country, lower(trim(sex, ' ')) AS sex, lower(trim(age, ' ')) AS age)
        FROM mortality_panel AS panel LEFT JOIN names USING (country)),
    faults AS (
        SELECT *, CASE WHEN (area_id IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL
                             AND sex IN ('female', 'male') AND age IN {BANDS}) IS NOT TRUE THEN 'bad_key'
                       WHEN (cases >= 0 AND population > 0) IS NOT TRUE THEN 'bad_counts' END AS fault
        FROM {with_bands("tidied")}),
    judged AS (
        SELECT * EXCLUDE (fault), coalesce(fault, if(row_id < max(row_id) OVER cell, 'superseded', 'kept')) AS status
        FROM faults WINDOW cell AS (PARTITION BY area_id, year, sex, age, fault))
    SELECT * REPLACE (if(status = 'kept', 100000 * cases::DOUBLE / population, rate) AS rate) FROM judged"""

FILL_HDI_GAPS = """
    WITH known AS (
        SELECT area_id, year, avg(hdi_for_year) AS hdi
        FROM mortality_panel WHERE hdi_for_year IS NOT NULL GROUP BY ALL),
    neighbours AS (
        SELECT row_id, own.area_id, own.year, hdi_for_year,
               max((known.year, hdi)) FILTER (known.year <= own.year) AS earlier,
               min((known.year, hdi)) FILTER (known.year >= own.year) AS later
        FROM mortality_panel AS own LEFT JOIN known ON own.area_id = known.area_id GROUP BY ALL)
    SELECT row_id, area_id, year,
           coalesce(hdi_for_year,
                    earlier[2] + (later[2] - earlier[2]) * (year - earlier[1]) / nullif(later[1] - earlier[1], 0),
                    earlier[2], later[2]) AS hdi,
           CASE WHEN hdi_for_year IS NOT NULL THEN 'reported' WHEN earlier[1] = year THEN 'same_year'
                WHEN earlier[1] < later[1] THEN 'interpolated' WHEN hdi IS NOT NULL THEN 'nearest'
                ELSE 'missing' END AS source
    FROM neighbours"""

SELECT_LISTED_ROWS = f"{_OBSERVATIONS} WHERE {_IS_LISTED}"

DROP_LISTED_ROWS = f"{_OBSERVATIONS} WHERE NOT {_IS_LISTED}"

RECODE_AGE_LEVELS = f"""
    SELECT row_id, age, CASE WHEN age IS NOT NULL THEN
               coalesce(band, 6 + dense_rank() OVER (PARTITION BY band ORDER BY age NULLS LAST))
           END::INT AS age_position
    FROM (SELECT *, list_position({BANDS}, age) AS band FROM {with_bands("mortality_panel")})"""

DERIVE_RATE_COLUMNS = """
    SELECT row_id, 100000 * cases::DOUBLE / nullif(population, 0) AS computed_rate,
           round_even(computed_rate, 0) + 0 AS rounded_rate, rate * population / 100000 AS implied_cases,
           CASE WHEN rate > -1 THEN ln(1 + rate) END AS rate_log
    FROM mortality_panel"""

CONTINENT_LOOKUP = (
    f"SELECT row_id, country, continent FROM {with_continent('mortality_panel')}"
)

ATTACH_AREA_DETAILS = """
    SELECT row_id, panel.area_id, year, rate, area_name, area_kind, remarks, areas.area_id IS NOT NULL AS matched
    FROM mortality_panel AS panel LEFT JOIN reporting_areas AS areas ON panel.area_id = areas.area_id"""

ATTACH_LEVEL_MEANS = f"SELECT row_id, {_LEVEL_MEANS} FROM mortality_panel"

YEAR_SIZE_ON_ROWS = (
    "SELECT row_id, year, count(*) OVER (PARTITION BY year) AS n FROM mortality_panel"
)

GROUP_RATE_ON_ROWS = """
    SELECT row_id, country, sex, rate,
           100000 * (sum(cases) FILTER (population IS NOT NULL) OVER own)::DOUBLE
               / nullif(sum(population) FILTER (cases IS NOT NULL) OVER own, 0) AS group_rate
    FROM mortality_panel WINDOW own AS (PARTITION BY country, sex)"""

SORT_BY_WEALTH = """
    SELECT row_id, country, year, gdp_per_capita,
           row_number() OVER (ORDER BY gdp_per_capita DESC NULLS LAST, row_id) AS position
    FROM mortality_panel"""

TOP_ROWS_PER_YEAR = """
    SELECT row_id, year, country, sex, age, rate, rank() OVER (PARTITION BY year ORDER BY rate DESC)::INT AS rank
    FROM mortality_panel WHERE rate IS NOT NULL QUALIFY rank <= 25"""
