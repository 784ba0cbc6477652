"""Upsert corrections and late-arriving cells into a stored panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import all_not_null
from panelrates.panel import PANEL_KEYS
from panelrates.plans.cell_table import CellTable
from panelrates.runtime import run_concurrently
from panelrates.sources.store import stored_table


def store_panel(panel: DataFrame, output: str) -> DataFrame:
    """Initialise the 'cells' table from the panel. Rows with a null key column are written to 'quarantine_panel'."""
    return _upsert(panel, output, "quarantine_panel", start_anew=True)


def merge_reports(reports: DataFrame, output: str) -> DataFrame:
    """Upsert reports into 'cells' and return the new table version with each cell's merge ``action``.

    Only partitions containing a reported cell are read and rewritten. Reports with a null key column are written
    to a new version of 'quarantine_reports'.
    """
    action = F.when(F.col("report_id").isNull(), "kept").when(
        F.col("row_id").isNull(), "inserted"
    )
    return _upsert(reports, output, "quarantine_reports").withColumn(
        "action", action.otherwise("updated")
    )


def _upsert(
    df: DataFrame, output: str, quarantine_name: str, start_anew: bool = False
) -> DataFrame:
    spark = df.sparkSession
    invalid_df = df.filter(~all_not_null(*PANEL_KEYS))
    cell_table = CellTable(spark, f"{output}/cells")
    quarantine_table = stored_table(spark, output, quarantine_name)
    run_concurrently(
        spark,
        [
            lambda: cell_table.upsert(df, start_anew),
            lambda: quarantine_table.write(invalid_df),
        ],
    )
    return cell_table.read()
