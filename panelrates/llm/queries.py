"""Queries that run each operator on a folder's full ``documents`` table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.llm.bpe import decode_documents, encode_documents
from panelrates.llm.corpus import in_fold, read_documents, read_labels
from panelrates.llm.exact_dedup import exact_duplicates
from panelrates.llm.language_id import fit_language_model
from panelrates.llm.license_scan import find_licenses
from panelrates.llm.minhash import MinHashSettings
from panelrates.llm.near_dedup import near_duplicates
from panelrates.llm.packing import SEQUENCE_TOKENS, chunk_documents, pack_pieces
from panelrates.llm.quality_classifier import fit_quality_classifier
from panelrates.llm.quality_rules import fit_quality_rules
from panelrates.llm.secret_scan import BASE_RULES, find_secrets
from panelrates.llm.statistics import with_statistics
from panelrates.llm.token_store import TokenStore
from panelrates.llm.tokenizing import BYTE_BPE, TOKEN_ID, WORD_BPE, get_tokenizer_path
from panelrates.runtime import scratch_folder, ensure_min_partitions, write_scratch


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the fixed rules and the isolation forest."""
    doc_stats = _materialize_statistics(spark, folder)
    verdicts = fit_quality_rules(doc_stats, read_labels(spark, folder)).judge(doc_stats)
    counts = (
        f"statistics.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    return verdicts.select("doc_id", *counts, "base_failed", "kept", "anomaly_score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = ensure_min_partitions(
        read_documents(spark, folder).select("doc_id", "text", "lang")
    ).withColumn("held_out", in_fold(2, 4))
    predictions = fit_language_model(docs.filter(~F.col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_BPE)
    return decode_documents(
        encode_documents(_read_texts(spark, folder), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        (F.length("id_bytes") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's placement and token id checksum."""
    pieces = chunk_documents(
        _read_texts(spark, folder),
        get_tokenizer_path(WORD_BPE),
        end_id=1,
        capacity=SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    doc_stats = _materialize_statistics(spark, folder)
    held_out = in_fold(0, 5)
    classifier = fit_quality_classifier(
        doc_stats, read_labels(spark, folder).filter(~held_out)
    )
    return classifier.classify(doc_stats).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the base rule matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset, token count and checksum."""
    store = TokenStore.write(
        _read_texts(spark, folder),
        scratch_folder(spark, "tokens"),
        get_tokenizer_path(BYTE_BPE),
        end_id=0,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's full-text license match and all licenses found in its paragraphs or lines."""
    return find_licenses(_read_texts(spark, folder)).select(
        "doc_id",
        "license",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, based on word bigram shingles."""
    groups = near_duplicates(
        _read_texts(spark, folder), MinHashSettings(shingle_words=2)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact duplicate group after whitespace normalization."""
    return exact_duplicates(_read_texts(spark, folder))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(read_documents(spark, folder).select("doc_id", "text"))


def _materialize_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return write_scratch(
        with_statistics(_read_texts(spark, folder)).drop("text"), "statistics"
    )
