"""Licence detection by matching digests of canonicalised text.

Copies of a licence differ in case, layout, punctuation, list markers, copyright lines and spelling. Canonicalisation
removes these differences, so copies can be matched by a hash join against the digests of known licences. Changing any
word of the terms changes the digest, so a modified licence never matches the original.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrates.llm.corpus import sanitized_text
from panelrates.llm.known_licenses import iter_license_variants
from panelrates.operators.joins import Lookup, broadcast_if_small
from panelrates.runtime import create_dataframe, write_scratch

# Spellings that the SPDX matching guidelines treat as equivalent, written without spaces or hyphens.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Must not match wrapped lines of the licence terms that start with "copyright notice" or "(c) you must".
_COPYRIGHT_LINE = r"(?:copyright *+(?:\(c\)|[©\d\[<{])|©|c\) *+\d{4}).*+(?:\r?\n[^\p{L}\n]*+all rights reserved)?"
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_LINE_START = r"(?md)^[^\p{L}\p{N}©\n]*+"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with one ``license`` and ``text`` row per variant."""
    return create_dataframe(
        spark, iter_license_variants(), "license string, text string"
    )


def read_license_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one text file per licence, using file names as licence identifiers."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        license_id.alias("license"), F.col("value").alias("text")
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of the canonicalised text, or null if the text has only copyright lines and punctuation."""
    return _digest(_canonicalize_lines(text))


def find_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Add ``license`` (the whole-text match) and ``licenses`` (all whole-text, paragraph and line matches).

    Unmatched texts, including null and empty ones, get null and an empty array. ``licenses`` is sorted. If several
    licences share the same text, ``license`` is the first in sort order. ``catalogue`` defaults to ``known_licenses``.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    digests = catalogue.select(
        "license", canonical_digest(F.col("text")).alias("digest")
    ).distinct()
    known_digests = broadcast_if_small(
        write_scratch(digests, "license-digests").dropna()
    )

    text_key = F.sha2(sanitized_text(), 256).alias("text_key")
    texts = docs.select(text_key, _canonicalize_lines(sanitized_text()).alias("lines"))
    paragraphs = F.filter(
        F.split("lines", "\n\n+"),
        lambda part: part.contains("\n") & (part != F.col("lines")),
    )
    segments = F.posexplode_outer(
        F.concat(F.array("lines"), paragraphs, F.split("lines", "\n"))
    ).alias("place", "unit")
    segment_digests = texts.select("text_key", segments).withColumn(
        "digest", F.explode_outer(F.array(_digest(F.col("unit"))))
    )
    matches = segment_digests.join(known_digests, "digest").groupBy("text_key")
    matches = matches.agg(
        F.min(F.when(F.col("place") == 0, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )
    keyed_docs = docs.drop("license", "licenses").select(
        F.struct("*").alias("row"), text_key
    )
    joined = Lookup.computed(matches, ["text_key"]).attach_to(keyed_docs)
    return joined.select(
        "row.*", "license", F.coalesce("licenses", F.array()).alias("licenses")
    )


def _canonicalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list markers, and keep only letters, digits and newlines."""
    stripped = F.regexp_replace(
        F.lower(text), f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    return F.regexp_replace(
        F.replace(stripped, F.lit(" & "), F.lit("and")), r"[^a-z\n\p{L}\p{N}]+", ""
    )


def _digest(lines: Column) -> Column:
    replacements = {"\n": ""} | EQUIVALENT_SPELLINGS
    canonical_text = reduce(
        lambda text, old: F.replace(text, F.lit(old), F.lit(replacements[old])),
        replacements,
        lines,
    )
    return F.when(lines.rlike("[^\n]"), F.sha2(canonical_text, 256))
