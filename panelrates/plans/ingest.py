"""Ingest raw CSV deliveries into the typed panel and quarantine malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.runtime import ensure_min_partitions
from panelrates.sources.csv_text import LineFormat
from panelrates.sources.store import stored_table, route_and_write_tables
from panelrates.sources.tables import DELIVERY_FIELDS

PANEL_TABLE = "panel"
QUARANTINE_TABLE = "quarantine"
# Total GDP may contain thousands separators, e.g. "1,234,567".
DELIVERY_FORMAT = LineFormat(DELIVERY_FIELDS, grouped_digits=["gdp_for_year"])
DELIVERY_HEADER = ",".join(DELIVERY_FIELDS)


def load_deliveries(
    lines: DataFrame, output: str, batch: int | None = None
) -> DataFrame:
    """Write the 'panel' and 'quarantine' tables under ``output`` in one pass, then read back and return the panel.

    Each table gets a new version, or is appended to if a streaming ``batch`` is given. Rows retain their source
    file and line for lineage.
    """
    columns = {
        PANEL_TABLE: [*lines.drop("line_text").columns, *DELIVERY_FIELDS],
        QUARANTINE_TABLE: [*lines.columns, "reason", "bad_column"],
    }
    target = F.when(F.col("reason").isNull(), PANEL_TABLE).otherwise(QUARANTINE_TABLE)
    return route_and_write_tables(
        DELIVERY_FORMAT.parse(ensure_min_partitions(lines)),
        output,
        target,
        columns,
        batch,
    )[PANEL_TABLE]


def load_or_reuse_panel(lines: DataFrame, output: str) -> DataFrame:
    """Return the existing panel if both tables have a committed version; otherwise run ``load_deliveries``."""
    panel, quarantine = (
        stored_table(lines.sparkSession, output, name)
        for name in (PANEL_TABLE, QUARANTINE_TABLE)
    )
    return (
        panel.read_latest()
        if panel.n_finished() and quarantine.n_finished()
        else load_deliveries(lines, output)
    )
