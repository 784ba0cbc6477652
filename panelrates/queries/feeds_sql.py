"""DuckDB SQL that computes the final results of the incremental and streaming queries from the complete feeds."""

from panelrates.queries.common_sql import (
    FIELDS,
    POOLED_RATE,
    TOTALS_AND_RATE,
    build_additive_ctes,
)
from panelrates.queries.deliveries_sql import LOAD_PANEL_CSV
from panelrates.queries.predictions_sql import PREDICTIONS_BY_MODEL, RATE_SCALE_ERRORS

_CELL_KEY = ("area_id", "year", "sex", "age")


def _latest_per_cell(table: str, order_by: str) -> str:
    return f"""(
    SELECT * FROM {table} WHERE COLUMNS({list(_CELL_KEY)}) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {", ".join(_CELL_KEY)} ORDER BY {order_by}) = 1)"""


_LATEST_REPORTS = _latest_per_cell(
    "panel_reports", "reported_at DESC NULLS LAST, report_id DESC"
)
_MERGED_FIELDS = ", ".join(
    (
        name
        if name in _CELL_KEY
        else f"CASE WHEN report_id IS NULL THEN panel.{name} ELSE reports.{name} END AS {name}"
    )
    for name in FIELDS
)
_PANEL_AND_REPORTS = """(
    SELECT *, ln(1 + rate) AS rate_log, 'train' AS role FROM mortality_panel WHERE rate > -1
    UNION ALL BY NAME
    SELECT DISTINCT *, 0 AS rate_log, 'report' AS role FROM panel_reports)"""

MERGE_PANEL_REPORTS = f"""
    SELECT area_id, {_MERGED_FIELDS}, row_id, report_id,
           CASE WHEN report_id IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM {_latest_per_cell("mortality_panel", "row_id DESC")} AS panel
    FULL JOIN {_LATEST_REPORTS} AS reports USING ({", ".join(_CELL_KEY)})"""

REFRESH_COUNTRY_YEAR_RATES = f"""
    SELECT country, year, count(*) AS n_cells, {TOTALS_AND_RATE}
    FROM ({MERGE_PANEL_REPORTS}) GROUP BY country, year"""

STREAM_CSV_INGEST = f"SELECT year, count(*) AS n, {TOTALS_AND_RATE} FROM ({LOAD_PANEL_CSV}) GROUP BY year"

STREAM_RATE_BY_YEAR_SEX = f"""
    SELECT year, sex, count(*) AS n_cells, {POOLED_RATE} AS rate FROM {_LATEST_REPORTS} GROUP BY year, sex"""

STREAM_DAILY_COVERAGE = """
    SELECT reported_at::DATE AS report_day, country, count(*) AS n_reports,
           count(*) FILTER (cases IS NULL OR population IS NULL OR population = 0) AS n_unusable
    FROM (SELECT DISTINCT * FROM panel_reports) WHERE reported_at IS NOT NULL GROUP BY report_day, country"""

# Reports get a placeholder label of 0, so negating the final residual gives the prediction.
STREAM_SCORE_REPORTS = f"""
    WITH {build_additive_ctes(_PANEL_AND_REPORTS, "report_id", "[5]")}
    SELECT report_id, prediction, CASE WHEN rate > -1 THEN ln(1 + rate) - prediction END AS residual
    FROM (SELECT report_id, rate, -residual AS prediction FROM step_6 WHERE role = 'report')"""

STREAM_MODEL_RMSE = f"""
    SELECT scored_at::DATE AS score_day, model, {RATE_SCALE_ERRORS}
    FROM {PREDICTIONS_BY_MODEL} WHERE scored_at IS NOT NULL GROUP BY score_day, model"""
