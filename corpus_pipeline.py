"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.llm.corpus import read_documents, read_labels
from panelrates.llm.exact_dedup import drop_exact_duplicates
from panelrates.llm.near_dedup import drop_near_duplicates
from panelrates.llm.packing import SEQUENCE_TOKENS, chunk_documents, pack_pieces
from panelrates.llm.quality_classifier import fit_quality_classifier
from panelrates.llm.secret_scan import mask_secrets
from panelrates.llm.statistics import with_statistics
from panelrates.llm.tokenizing import WORD_BPE, get_tokenizer_path
from panelrates.runtime import ensure_min_partitions, write_scratch
from panelrates.session import get_or_create_session

END_ID = 1


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``sf_dir``. Keep all rows if there are no labels."""
    features_df = with_statistics(
        ensure_min_partitions(read_documents(spark, sf_dir).select("doc_id", "text"))
    )
    return fit_quality_classifier(
        features_df, read_labels(spark, sf_dir)
    ).keep_accepted(ensure_min_partitions(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the lowest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars`` for the affected documents. No rows are dropped."""
    return mask_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token ids, assigned sequence and offset."""
    chunks_df = chunk_documents(
        docs, get_tokenizer_path(WORD_BPE), END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    ).pieces


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_first_near_copies),
    ("secret_scan", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(get_or_create_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
