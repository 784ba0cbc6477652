"""Readers and shared transformations for the document and label tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.operators.joins import Lookup
from panelrates.runtime import materialize, short_lived_scratch


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1) for a subset of documents, identified by ``doc_id``."""
    return spark.read.parquet(f"{input_dir}/labels.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` as a long and sanitized ``text``, avoiding name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def join_quality_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``df`` with the mean ``quality`` label per ``doc_id``, ignoring null ids and labels."""
    return df.join(
        labels.groupBy("doc_id").agg(F.avg("quality").alias("quality")).dropna(),
        "doc_id",
    )


def filter_by_verdict(
    docs: DataFrame,
    verdict_fn: Callable[[DataFrame], DataFrame],
    key_exprs: Mapping[str, Column],
) -> DataFrame:
    """Filter ``docs`` to the rows marked ``kept`` by ``verdict_fn``, which returns one verdict per row.

    ``key_exprs`` maps the verdicts' key columns to expressions on ``docs``. At most one row is kept per key. Only
    rejected or duplicate keys are joined, so texts are not shuffled as long as those keys fit in a broadcast.
    """
    join_keys = [f"identity_{name}" for name in key_exprs]
    with short_lived_scratch(docs.sparkSession):
        grouped = verdict_fn(docs).groupBy(
            *(F.col(name).alias(key) for name, key in zip(key_exprs, join_keys))
        )
        verdicts_df = grouped.agg(
            F.bool_or("kept").alias("one_stays"), F.count("*").alias("n_rows")
        )
        flagged_keys_df = materialize(
            verdicts_df.filter(~F.col("one_stays") | (F.col("n_rows") > 1)).drop(
                "n_rows"
            )
        )
    keyed_df = docs.select(F.struct("*").alias("row"), *key_exprs.values()).toDF(
        "row", *join_keys
    )
    joined_df = Lookup.stored(flagged_keys_df, join_keys).attach_to(keyed_df)
    accepted_df = joined_df.filter(F.col("one_stays").isNull())
    if not flagged_keys_df.filter("one_stays").isEmpty():
        accepted_df = accepted_df.unionByName(
            joined_df.filter("one_stays").dropDuplicates(join_keys)
        )
    return accepted_df.select("row.*")
