"""Materialized pooled rates, updated incrementally with each batch.

Each batch is upserted into a table of cell-level counts. Totals are stored per partition, so a rewritten partition's
totals can be replaced without rereading its old cells. Each table version includes its own totals, so cells and totals
stay consistent if a job fails midway.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.functions.columns import all_not_null, alias_columns
from panelrates.functions.rates import rate_from_counts
from panelrates.panel import PANEL_KEYS
from panelrates.plans.cell_table import VERSION, CellTable, add_version_columns
from panelrates.runtime import create_dataframe
from panelrates.sources.files import list_names
from panelrates.sources.tables import REPORT_SCHEMA

_PARTITION_TOTALS_TABLE = "part_totals"


@dataclass(frozen=True)
class RateTable:
    """Pooled rates grouped by the ``by`` columns, computed from the latest version of each cell."""

    spark: SparkSession
    folder: str
    by: Sequence[str]

    def apply(self, df: DataFrame) -> None:
        """Upsert a batch of reports or panel rows. This operation is idempotent."""
        counts = add_version_columns(df).select(
            *dict.fromkeys([*PANEL_KEYS, *self.by, "cases", "population", *VERSION])
        )
        with self._cells.upserting(counts) as upsert:
            partials = (
                self._totals()
                .filter(~F.col("part").isin(*upsert.rewritten))
                .union(self._amounts(upsert.after))
            )
            _sum_by_group(partials, ["part", *self.by]).write.parquet(
                f"{upsert.folder}/{_PARTITION_TOTALS_TABLE}"
            )

    def read(self) -> DataFrame:
        """Return ``n_cells``, totals and ``rate`` per group. Totals exclude cells with null cases or population."""
        counts = {
            name: F.when(F.col("n_counted") > 0, F.col(name))
            for name in ("cases", "population")
        }
        totals = _sum_by_group(self._totals(), self.by)
        return totals.select(*self.by, "n_cells", *alias_columns(counts)).withColumn(
            "rate", rate_from_counts()
        )

    @property
    def _cells(self) -> CellTable:
        return CellTable(self.spark, self.folder)

    def _totals(self) -> DataFrame:
        empty_df = self._amounts(
            create_dataframe(self.spark, [], f"{REPORT_SCHEMA}, part string")
        )
        versions = self._cells.versions
        if not versions.n_finished():
            return empty_df
        version_path = versions.latest_folder()
        if _PARTITION_TOTALS_TABLE not in list_names(self.spark, version_path):
            # Legacy tables have no partition totals until their next upsert.
            return self._amounts(self._cells.read_with_parts())
        return self.spark.read.schema(empty_df.schema).parquet(
            f"{version_path}/{_PARTITION_TOTALS_TABLE}"
        )

    def _amounts(self, cells: DataFrame) -> DataFrame:
        """Return each cell's contribution to the totals for its partition and group."""
        rate_inputs = {
            "n_counted": F.lit(1),
            "cases": F.col("cases"),
            "population": F.col("population"),
        }
        measures = {"n_cells": F.lit(1)} | {
            name: F.when(all_not_null("cases", "population"), value).otherwise(0)
            for name, value in rate_inputs.items()
        }
        return cells.select(
            "part",
            *self.by,
            *(value.cast("long").alias(name) for name, value in measures.items()),
        )


def _sum_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("n_cells", "n_counted", "cases", "population")
    )
    return df.groupBy(*by).agg(*sums)
