"""DuckDB SQL equivalents of the area queries."""

from panelrates.queries.common_sql import POOLED_RATE

AREA_YEAR_RATES = f"""
    SELECT area_id, year, count(*) AS n, sum(cases)::BIGINT AS total_cases,
           sum(population)::BIGINT AS total_population, {POOLED_RATE} AS rate
    FROM mortality_panel GROUP BY area_id, year"""

THREE_RATES_BY_AREA = f"""
    SELECT whole.*, mean_yearly_rate
    FROM (SELECT area_id, {POOLED_RATE} AS pooled_rate, avg(rate) AS mean_rate
          FROM mortality_panel GROUP BY area_id) AS whole
    JOIN (SELECT area_id, avg(rate) AS mean_yearly_rate FROM ({AREA_YEAR_RATES}) GROUP BY area_id) AS yearly
      ON whole.area_id IS NOT DISTINCT FROM yearly.area_id"""

AREA_RATE_TRENDS = f"""
    SELECT area_id, count(*) AS n_years, CASE WHEN n_years > 1 THEN regr_slope(rate, year) END AS slope,
           avg(rate) - slope * avg(year) AS intercept
    FROM ({AREA_YEAR_RATES}) WHERE area_id IS NOT NULL AND year IS NOT NULL AND rate IS NOT NULL
    GROUP BY area_id"""

SHRUNKEN_AREA_EFFECTS = """
    SELECT area_id, count(*) AS n, global_mean, sum(label - global_mean) / (count(*) + 5) AS effect
    FROM (SELECT area_id, ln(1 + rate) AS label, avg(ln(1 + rate)) OVER () AS global_mean
          FROM mortality_panel WHERE rate > -1)
    GROUP BY area_id, global_mean"""

REORDER_AREA_LEVELS = """
    SELECT area_id, avg(rate) AS mean_rate,
           row_number() OVER (ORDER BY round(avg(rate), 9) NULLS LAST, area_id) AS position
    FROM mortality_panel WHERE area_id IS NOT NULL GROUP BY area_id"""
