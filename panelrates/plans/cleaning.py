"""Panel cleaning: normalise labels, deduplicate cells, and impute missing development index values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrates.functions.columns import all_not_null
from panelrates.functions.rates import rate_from_counts
from panelrates.operators.joins import Lookup
from panelrates.operators.patterns import build_name_lookup
from panelrates.panel import AGE_BANDS, PANEL_KEYS, SEXES, with_age_bands
from panelrates.sources.store import route_and_write_tables

CLEAN_TABLE = "clean_panel"
QUARANTINE_TABLE = "quarantine_rows"


def clean_panel(panel: DataFrame, patterns: DataFrame, output: str) -> DataFrame:
    """Write 'kept' rows to 'clean_panel' and the rest to 'quarantine_rows', then return the union of the stored tables.

    Country names are standardised where exactly one pattern matches, and sex and age labels are normalised. A row's
    ``status`` is 'bad_key' or 'bad_counts' if it fails validation, or 'superseded' if a later valid row has the same
    key. The rate of each kept row is recomputed from its counts.
    """
    enriched = build_name_lookup(panel, "country", patterns, "country_name").attach_to(
        panel
    )
    labels = {name: F.lower(F.trim(name)) for name in ("sex", "age")}
    labels["country"] = F.coalesce("country_name", "country")
    has_valid_key = (
        all_not_null("country", *PANEL_KEYS)
        & F.col("sex").isin(*SEXES)
        & F.col("age").isin(*AGE_BANDS)
    )
    has_valid_counts = (
        all_not_null("cases", "population")
        & (F.col("cases") >= 0)
        & (F.col("population") > 0)
    )
    normalised = with_age_bands(enriched.withColumns(labels))

    # The lookup only holds duplicated keys, so the join avoids shuffling the panel as long as there are few of them.
    latest_row_id = F.when(F.count("*") > 1, F.max("row_id")).alias("latest")
    duplicates = (
        normalised.filter(has_valid_key & has_valid_counts)
        .groupBy(*PANEL_KEYS)
        .agg(latest_row_id)
        .dropna()
    )
    status = (
        F.when(~has_valid_key, "bad_key")
        .when(~has_valid_counts, "bad_counts")
        .when(F.col("row_id") < F.col("latest"), "superseded")
        .otherwise("kept")
    )
    tagged = (
        Lookup.computed(duplicates, PANEL_KEYS)
        .attach_to(normalised)
        .select(*panel.columns, status.alias("status"))
    )
    is_kept = F.col("status") == "kept"
    df = tagged.withColumn(
        "rate", F.when(is_kept, rate_from_counts()).otherwise(F.col("rate"))
    )
    table = F.when(is_kept, CLEAN_TABLE).otherwise(QUARANTINE_TABLE)
    stored = route_and_write_tables(
        df, output, table, dict.fromkeys((CLEAN_TABLE, QUARANTINE_TABLE), df.columns)
    )
    return stored[CLEAN_TABLE].union(stored[QUARANTINE_TABLE])


def fill_yearly_gaps(panel: DataFrame, column: str, name: str) -> DataFrame:
    """Impute nulls in ``column`` within each area, adding the result as ``name`` along with each value's ``source``.

    Sources in order of precedence: 'reported' (the row's own value), 'same_year' (that year's mean), 'interpolated'
    (between the nearest known years) and 'nearest' (the nearest known year). Values that cannot be imputed,
    including those with a null area or year, are marked 'missing'.
    """
    # Clamp means and interpolated values, since floating-point error can push them outside their input range.
    mean = F.least(F.greatest(F.avg(column), F.min(column)), F.max(column))
    yearly_means = (
        panel.filter(all_not_null("area_id", "year"))
        .groupBy("area_id", "year")
        .agg(mean.alias("value"))
    )
    observation = F.when(
        all_not_null("value"),
        F.struct(F.col("year").cast("double").alias("year"), "value"),
    )
    prev_obs, next_obs = (
        F.last(observation, ignorenulls=True).over(
            Window.partitionBy("area_id").orderBy(order)
        )
        for order in (F.asc("year"), F.desc("year"))
    )
    gap_fraction = F.try_divide(
        F.col("year") - prev_obs.year, next_obs.year - prev_obs.year
    )
    interpolated = prev_obs.value + (next_obs.value - prev_obs.value) * gap_fraction
    clamped = F.sort_array(F.array(prev_obs.value, interpolated, next_obs.value))[1]
    has_bounds = all_not_null(prev_obs, next_obs)
    filled = F.coalesce(
        "value", F.when(has_bounds, clamped), prev_obs.value, next_obs.value
    ).alias("_filled")
    method = (
        F.when(all_not_null("value"), "same_year")
        .when(has_bounds, "interpolated")
        .otherwise("nearest")
        .alias("_way")
    )
    lookup = Lookup.computed(
        yearly_means.select("area_id", "year", filled, method).dropna(),
        ["area_id", "year"],
    )
    source = F.when(all_not_null(column), "reported").otherwise(
        F.coalesce("_way", F.lit("missing"))
    )
    value = F.coalesce(column, "_filled")
    return lookup.attach_to(panel).select(
        *panel.columns, value.alias(name), source.alias("source")
    )
