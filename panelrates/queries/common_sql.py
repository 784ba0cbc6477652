"""DuckDB SQL fragments shared by several queries. They favour readability over performance."""

FIELDS = (
    "country",
    "year",
    "sex",
    "age",
    "cases",
    "population",
    "rate",
    "country_year",
    "hdi_for_year",
    "gdp_for_year",
    "gdp_per_capita",
    "generation",
)
BANDS = "['5-14 years', '15-24 years', '25-34 years', '35-54 years', '55-74 years', '75+ years']"
AGE_BAND = f"coalesce({BANDS}[list_position(['1', '2', '3', '4', '5', '6'], age)], age)"

PAIRED_CASES = "sum(cases) FILTER (population IS NOT NULL)"
PAIRED_POPULATION = "sum(population) FILTER (cases IS NOT NULL)"
POOLED_RATE = f"100000 * ({PAIRED_CASES})::DOUBLE / nullif({PAIRED_POPULATION}, 0)"
TOTALS_AND_RATE = f"""
    ({PAIRED_CASES})::BIGINT AS cases, ({PAIRED_POPULATION})::BIGINT AS population, {POOLED_RATE} AS rate"""


def with_bands(table: str) -> str:
    """Return a subquery that replaces age codes with age band names."""
    return f"(SELECT * REPLACE ({AGE_BAND} AS age) FROM {table})"


def with_continent(table: str) -> str:
    """Return a subquery that adds ``continent``, which is null unless the country matches exactly one pattern."""
    return f"""(
    SELECT * FROM {table} LEFT JOIN (
        SELECT country, min(continent) AS continent
        FROM (SELECT DISTINCT country FROM {table}) JOIN country_patterns ON regexp_matches(country, pattern, 'i')
        GROUP BY country HAVING count(*) = 1
    ) USING (country))"""


def boxes(table: str, group_by: str) -> str:
    """Return a query that computes box plot statistics of ``rate`` per group."""
    return f"""
    SELECT {group_by}, count(*) AS n, q1, median, q3,
           least(q1, min(rate) FILTER (NOT is_outlier)) AS whisker_low,
           greatest(q3, max(rate) FILTER (NOT is_outlier)) AS whisker_high,
           count(*) FILTER (is_outlier) AS n_outliers
    FROM {with_outlier_fences(table, group_by)} GROUP BY {group_by}, q1, median, q3"""


def with_outlier_fences(table: str, group_by: str) -> str:
    """Return a subquery that drops null rates and adds per-group quartiles, IQR fences and an outlier flag."""
    return f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           rate < lower_fence - 1e-9 OR rate > upper_fence + 1e-9 AS is_outlier
    FROM (
        SELECT *, quantile_cont(rate, 0.25) OVER own AS q1, quantile_cont(rate, 0.5) OVER own AS median,
               quantile_cont(rate, 0.75) OVER own AS q3
        FROM {table} WHERE rate IS NOT NULL WINDOW own AS (PARTITION BY {group_by})))"""


def split(table: str, key: str) -> str:
    """Return a subquery that adds ``rate_log``, ``stratum`` and ``role`` for a stratified train/test split."""
    return f"""(
    WITH labelled AS (SELECT *, CASE WHEN rate > -1 THEN ln(1 + rate) END AS rate_log FROM {table}),
    breaks AS (
        SELECT list_sort(list_distinct(quantile_cont(rate_log, [0, 0.25, 0.5, 0.75, 1]))) AS ends FROM labelled),
    strata AS (
        SELECT labelled.*, CASE WHEN rate_log IS NOT NULL
               THEN 1 + len(list_filter(ends[2:], lambda upper_end: upper_end < rate_log)) END::INT AS stratum
        FROM labelled, breaks)
    SELECT *, CASE WHEN stratum IS NULL THEN 'unused'
                   WHEN row_number() OVER (PARTITION BY stratum ORDER BY md5('1|' || {key}))
                        <= (count(*) OVER (PARTITION BY stratum) + 4) // 5 THEN 'test'
                   ELSE 'train' END AS role
    FROM strata)"""


ADDITIVE_STEPS = ("sex", "country", "year", "age", "gdp_per_capita", "gdp_per_capita")
PENALTY_GRID = "list_transform(range(31), lambda step: step / 2)"


def build_additive_ctes(table: str, key: str, penalties: str) -> str:
    """Build the additive model's CTEs: ``effects_1`` to ``effects_6`` and ``step_0`` to ``step_6``.

    Each step contains every labelled row once per penalty. Effects are fitted on the rows whose ``role`` is
    'train' and subtracted from the ``residual`` of every row.
    """
    ctes = [f"""
    step_0 AS (
        WITH labelled AS (SELECT * FROM {with_bands(table)} WHERE rate_log IS NOT NULL)
        SELECT {key}, {", ".join(dict.fromkeys(ADDITIVE_STEPS))}, rate, rate_log, role, 0 AS n_unseen,
               rate_log - (SELECT avg(rate_log) FROM labelled WHERE role = 'train') AS residual,
               unnest({penalties})::DOUBLE AS penalty
        FROM labelled)"""]
    for step, term in enumerate(ADDITIVE_STEPS, 1):
        ctes.append(
            f"""
    effects_{step} AS (
        SELECT penalty AS fitted_with, {term} AS level, count(*) AS n, sum(residual) / (count(*) + penalty) AS effect
        FROM step_{step - 1} WHERE role = 'train' GROUP BY penalty, {term}),
    step_{step} AS (
        SELECT earlier.* REPLACE (residual - coalesce(effect, 0) AS residual, n_unseen + (n IS NULL)::INT AS n_unseen)
        FROM step_{step - 1} AS earlier
        LEFT JOIN effects_{step} ON penalty = fitted_with AND {term} IS NOT DISTINCT FROM level)"""
        )
    return ",".join(ctes)
