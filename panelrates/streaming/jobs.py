"""Streaming job implementations.

No job uses a watermark: late rows count toward their event date and duplicates count once, however late they arrive.
Results therefore do not depend on arrival order, micro-batch boundaries or restarts.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrates.functions.rates import rate_from_counts
from panelrates.models.additive import AdditiveModel
from panelrates.panel import LABEL
from panelrates.plans.evaluation import MODELS, errors_by_model, merge_error_metrics
from panelrates.plans.ingest import PANEL_TABLE, load_deliveries
from panelrates.plans.modelling import prepare_model_rows
from panelrates.plans.rate_table import RateTable
from panelrates.runtime import cached
from panelrates.sources.csv_files import number_lines, read_text
from panelrates.sources.tables import DELIVERY_SCHEMA, PREDICTION_SCHEMA, REPORT_SCHEMA
from panelrates.streaming.base import StreamingJob, deduplicate_stream


class CsvIngest(StreamingJob):
    """Loads incoming CSV deliveries into the 'panel' and 'quarantine' tables."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_deliveries(number_lines(batch_df), self.output, batch_id)

        return self._run(read_text(self._reader(), self.inbox), write_batch, interval)

    def result(self) -> DataFrame:
        return self._table(PANEL_TABLE).read_batches(DELIVERY_SCHEMA)


class YearSexRates(StreamingJob):
    """Maintains rates by year and sex from a feed in which later reports supersede earlier ones."""

    @property
    def _rates(self) -> RateTable:
        return RateTable(self.spark, f"{self.output}/rates", by=["year", "sex"])

    def start(self, interval: str | None = None) -> StreamingQuery:
        return self._run(
            self._arrivals(REPORT_SCHEMA),
            lambda batch_df, _: self._rates.apply(batch_df),
            interval,
        )

    def result(self) -> DataFrame:
        return self._rates.read()


class DailyCoverage(StreamingJob):
    """Counts total and unusable reports (those with no computable rate) per day and country."""

    TABLE = "daily_coverage"
    SCHEMA = "report_day date, country string, n_reports bigint, n_unusable bigint"

    def start(self, interval: str | None = None) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            increments = batch_df.select(
                "report_day", "country", F.lit(1), F.col("is_unusable").cast("int")
            )
            counts = (
                self._table(self.TABLE)
                .read_before(batch_id, self.SCHEMA)
                .union(increments)
            )
            sums = (F.sum(name).alias(name) for name in ("n_reports", "n_unusable"))
            self._table(self.TABLE).write(
                counts.groupBy("report_day", "country").agg(*sums), batch_id
            )

        df = _add_date_column(
            self._arrivals(REPORT_SCHEMA), "reported_at", "report_day"
        )
        reports = df.select(
            "report_id",
            "report_day",
            "country",
            rate_from_counts().isNull().alias("is_unusable"),
        )
        return self._run(deduplicate_stream(reports), write_batch, interval)

    def result(self) -> DataFrame:
        return self._table(self.TABLE).read_latest(self.SCHEMA)


class DailyModelErrors(StreamingJob):
    """Tracks each model's daily error on the rate scale as predictions are logged."""

    TABLE = "daily_errors"
    SCHEMA = (
        "score_day date, model string, n bigint, rmse double, rmse_corrected double"
    )

    def start(self, interval: str | None = None) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_metrics = errors_by_model(batch_df, by=["score_day"])
            metrics = (
                self._table(self.TABLE)
                .read_before(batch_id, self.SCHEMA)
                .union(batch_metrics)
            )
            self._table(self.TABLE).write(
                merge_error_metrics(metrics, by=["score_day"]), batch_id
            )

        df = _add_date_column(
            self._arrivals(PREDICTION_SCHEMA), "scored_at", "score_day"
        )
        return self._run(
            deduplicate_stream(df.select("log_id", "score_day", "rate", *MODELS)),
            write_batch,
            interval,
        )

    def result(self) -> DataFrame:
        return self._table(self.TABLE).read_latest(self.SCHEMA)


@dataclass(frozen=True)
class ReportScoring(StreamingJob):
    """Scores each report once with a fixed additive ``model``. The residual shows how anomalous its rate is.

    The first run saves the model in ``output``. Later runs load the saved model, so ``model`` can be omitted.
    """

    model: AdditiveModel | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        model = self._saved_model

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as reports:
                residual = F.col(LABEL) - F.col("prediction")
                scored_df = model.predict(reports).select(
                    "report_id", "prediction", residual.alias("residual")
                )
                self._table("scored_reports").write(scored_df, batch_id)

        terms = {table.term for table in model.tables}
        reports = prepare_model_rows(self._arrivals(REPORT_SCHEMA)).select(
            "report_id", LABEL, *sorted(terms)
        )
        return self._run(deduplicate_stream(reports), write_batch, interval)

    def result(self) -> DataFrame:
        return self._table("scored_reports").read_batches(
            "report_id bigint, prediction double, residual double"
        )

    @cached_property
    def _saved_model(self) -> AdditiveModel:
        model_store = self._table("model")
        if self.model is not None and not model_store.n_finished():
            with model_store.attempt() as path:
                self.model.save(self.spark, path)
        return AdditiveModel.load(self.spark, model_store.latest_folder())


def _add_date_column(df: DataFrame, timestamp_col: str, date_col: str) -> DataFrame:
    return df.filter(F.col(timestamp_col).isNotNull()).withColumn(
        date_col, F.col(timestamp_col).cast("date")
    )
