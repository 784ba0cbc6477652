"""DuckDB SQL equivalents of the queries on the prediction log."""

_DISTINCT_PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log)"
_BY_VALUETYPE = f"""(
    SELECT log_id, unnest(['actual', 'lm', 'rf']) AS valuetype, year, population,
           unnest([rate, exp(lm), exp(rf)]) AS rate
    FROM {_DISTINCT_PREDICTIONS})"""

PREDICTIONS_BY_MODEL = f"""(
    SELECT *, CASE WHEN rate > -1 THEN ln(1 + rate) - p END AS log_error
    FROM (SELECT *, unnest(['lm', 'rf']) AS model, unnest([lm, rf]) AS p FROM {_DISTINCT_PREDICTIONS}))"""
RATE_SCALE_ERRORS = """
    count(rate - p) AS n, sqrt(avg((rate - exp(p)) ^ 2)) AS rmse,
    sqrt(avg((rate - (exp(p) - 1)) ^ 2)) AS rmse_corrected"""

UNPIVOT_PREDICTIONS = (
    f"SELECT *, rate * population / 100000 AS implied_cases FROM {_BY_VALUETYPE}"
)

PREDICTION_RESIDUALS = f"""
    SELECT log_id, model, exp(p) AS predicted, exp(p) - 1 AS predicted_corrected, rate - exp(p) AS residual,
           residual ^ 2 AS squared_residual
    FROM {PREDICTIONS_BY_MODEL}"""

MODEL_COMPARISON = f"""
    SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse NULLS LAST, model) = 1 AS is_best
    FROM (SELECT model, {RATE_SCALE_ERRORS}
          FROM (SELECT unnest(['lm', 'rf']) AS model) LEFT JOIN {PREDICTIONS_BY_MODEL} USING (model) GROUP BY model)"""

RMSE_BY_SEGMENT = f"""
    SELECT country, sex, age, model, count(*) AS n_entries, count(log_error) AS n_scored,
           sqrt(avg(log_error ^ 2)) AS rmse_log
    FROM {PREDICTIONS_BY_MODEL} GROUP BY country, sex, age, model"""

PREDICTED_VS_ACTUAL_BY_YEAR = f"""
    SELECT *, rate - (valuetype <> 'actual')::INT AS rate_corrected
    FROM (SELECT year, valuetype,
                 sum(rate * population) / nullif(sum(population) FILTER (rate IS NOT NULL), 0) AS rate
          FROM {_BY_VALUETYPE} GROUP BY year, valuetype)"""

BEST_RUN_BY_COUNTRY = f"""
    SELECT country, model, run_id, count(*) AS n, sqrt(avg(log_error ^ 2)) AS rmse_log
    FROM {PREDICTIONS_BY_MODEL} WHERE log_error IS NOT NULL GROUP BY country, model, run_id
    QUALIFY row_number() OVER (PARTITION BY country, model ORDER BY round(rmse_log, 9), run_id) = 1"""
