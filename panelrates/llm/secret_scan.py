"""Detect and mask credentials with a trigram index, using only Spark SQL functions.

Each rule's pattern is converted to a Boolean trigram query. The postings of those trigrams are intersected to find
candidate texts, and the pattern runs only on its candidates. A rule with no required trigrams runs on every text.
As a result, the cost of a scan is nearly independent of the number of rules.
"""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrates.functions.columns import alias_columns
from panelrates.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from panelrates.operators.joins import Lookup

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as the leftmost non-overlapping matches of a Java regex ``pattern``.

    Matches whose ``group`` is shorter than ``min_length`` are ignored. The pattern must not match an empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{32,}=*"),
    SecretRule(
        "url_password", r"\b[a-z][a-z0-9+]{1,15}://[^\s:/@]{1,64}:[^\s/@]{3,128}@"
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index from each binary ``trigram`` of a lowercased text to the text's hash, ``text_key``.

    If ``trigrams`` is given, only those are indexed. An index of all trigrams can be stored and reused with any rules.
    """
    texts = docs.select(
        F.xxhash64("text").alias("text_key"),
        F.lower("text").cast("binary").alias("bytes"),
    )
    starts = F.explode_outer(
        F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    )
    postings = texts.withColumn("start", starts).select(
        F.substring("bytes", "start", 3).alias("trigram"), "text_key"
    )
    if trigrams is not None:
        postings = postings.filter(
            F.col("trigram").cast("string").isin(sorted(trigrams))
        )
    return postings.distinct().filter(F.length("trigram") == 3)


def candidate_texts(postings: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each ``text_key`` whose postings satisfy at least one query, with those queries' keys as ``rules``."""
    trigram = F.col("trigram").cast("string")
    query_postings = postings.filter(trigram.isin(sorted(_collect_trigrams(queries))))
    trigrams_by_text = query_postings.groupBy("text_key").agg(
        F.collect_set(trigram).alias("trigrams")
    )
    matched_rules = F.array_compact(
        F.array(
            *(
                F.when(_query_to_predicate(query), rule_id)
                for rule_id, query in queries.items()
            )
        )
    )
    return trigrams_by_text.select("text_key", matched_rules.alias("rules")).filter(
        F.size("rules") > 0
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of (``start``, ``rule``, ``end``, ``kind``) structs sorted by start and then rule.

    Positions are zero-based code point offsets, and ends are exclusive. Spans from different rules may overlap. A null
    or empty text gets an empty array. If no precomputed ``postings`` are given for these documents, only the postings
    that the rules need are built.
    """
    return _scan_documents(docs.drop("secrets"), rules, postings).select(
        "row.*", "secrets"
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = MASK,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping secrets into a single mask.

    Changed rows get their new length in ``length_column``. All other rows, including null texts, are unchanged.
    """
    # UTF-32 is fixed-width, so a position can be accessed without scanning the preceding text.
    masked_text = _evaluate_once(
        F.encode("text", "UTF-32"),
        lambda utf32: F.array_join(_split_around_secrets(utf32), mask),
    )
    masked_df = _scan_documents(docs, rules).select(
        "row", F.when(F.size("secrets") > 0, masked_text).alias("cleaned")
    )
    updated_row = F.col("row").withField("text", F.coalesce("cleaned", "row.text"))
    if length_column:
        updated_row = updated_row.withField(
            length_column, F.coalesce(F.length("cleaned"), F.col("row")[length_column])
        )
    return masked_df.select(updated_row.alias("row")).select("row.*")


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None = None
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its ``text`` and detected ``secrets``."""
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    if queries:
        postings = (
            build_trigram_index(docs, _collect_trigrams(queries))
            if postings is None
            else postings
        )
        # A hash collision merges the trigrams of different texts, which can only add candidates.
        rows = Lookup.computed(
            candidate_texts(postings, queries), ["text_key"]
        ).attach_to(rows)

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("rules", rule_id).eqNullSafe(True)
            if rule_id in queries
            else F.lit(True)
        )
        return F.when(
            is_candidate & F.col("text").rlike(rule.pattern),
            _find_match_spans(rule_id, rule),
        ).otherwise(F.array())

    spans = F.sort_array(
        F.concat(*(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)))
    )
    # Emit the array from a generator so it is evaluated once, however many downstream expressions use it.
    return rows.withColumn("text", F.col("row.text")).select(
        "row", "text", F.explode(F.array(spans)).alias("secrets")
    )


def _split_around_secrets(utf32: Column) -> Column:
    """Split a UTF-32 text into the segments around its ``secrets``, with null between overlapping secrets."""

    def decode_segment(start: Column, end: Column) -> Column:
        with_bom = F.concat(
            F.lit(BOM_UTF32_BE), F.substring(utf32, 4 * start + 1, 4 * (end - start))
        )
        return F.when(start <= end, F.decode(with_bom, "UTF-32"))

    starts = F.concat(F.array(F.lit(0)), _prefix_scan(F.col("secrets.end"), F.greatest))
    return F.zip_with(
        starts, F.concat("secrets.start", F.array(F.length("text"))), decode_segment
    )


def _collect_trigrams(queries: dict[int, Query]) -> set[str]:
    return set().union(*map(trigrams_in, queries.values()))


def _query_to_predicate(query: Query) -> Column:
    if isinstance(query, str):
        return F.array_contains("trigrams", query)
    return reduce(
        operator.and_ if isinstance(query, AllOf) else operator.or_,
        map(_query_to_predicate, query.parts),
    )


def _find_match_spans(rule_id: int, rule: SecretRule) -> Column:
    """Return the spans of a rule's matches. End offsets are the cumulative sum of gap and match lengths."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def build_span(part: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(part["match"]),
            "rule": F.lit(rule_id),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.when(
            F.length(part["value"]) >= rule.min_length, F.struct(*alias_columns(fields))
        )

    def locate_matches(parts: Column) -> Column:
        ends = _prefix_scan(
            F.transform(
                parts, lambda part: F.length(part["gap"]) + F.length(part["match"])
            ),
            operator.add,
        )
        return F.filter(
            F.zip_with(parts, ends, build_span), lambda span: span.isNotNull()
        )

    return _evaluate_once(parts, locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array in O(log n) passes, doubling the stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(x, F.get(acc, i - stride))
            ).otherwise(x),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used for every element of an array."""
    return F.transform(F.array(value), func)[0]
