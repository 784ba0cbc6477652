"""Text statistics used by the quality rules and the quality classifier.

A word is a run of characters other than ASCII whitespace, and characters are code points.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelrates.functions.arrays import to_struct_array
from panelrates.llm.arrays import TextParts, first_occurrence_mask, factorize_rows
from panelrates.llm.tasks import apply_to_texts

# The regex character class that each of these statistics counts.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_exclamations": r"[!?]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)
# Smooth ratios with a pseudocount of plain words, so that very short texts do not get extreme values.
_PRIOR_WORDS = 10
_PRIOR_WORD_CHARS = 5


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``, a struct of the ``STATISTICS`` of the whole text. All are 0 for a null or blank text.

    ``n_stutters`` counts words equal to the previous word, ``n_repeat_words`` counts words covered by a word trigram
    that occurs more than once in the text, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return docs.withColumn(
        "statistics", apply_to_texts(count_statistics, schema, "text")
    )


def count_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the statistics for a slice of texts. Characters are classified once per distinct word."""
    words = TextParts.words(texts)
    lines = TextParts.lines(texts)
    text_word_codes = factorize_rows(words.owners, words.codes)

    def sum_per_text(distinct_word_values: pa.Array) -> np.ndarray:
        return words.total(distinct_word_values.to_numpy()[words.codes])

    return to_struct_array(
        n_words=words.counts,
        word_chars=sum_per_text(pc.utf8_length(words.distinct)),
        n_distinct_words=words.total(first_occurrence_mask(text_word_codes)),
        n_stutters=words.total(np.diff(text_word_codes, prepend=-1) == 0),
        n_repeat_words=words.total(_repeated_window_mask(text_word_codes)),
        n_lines=lines.counts,
        n_dup_lines=lines.total(
            ~first_occurrence_mask(factorize_rows(lines.owners, lines.codes))
        ),
        **{
            name: sum_per_text(pc.count_substring_regex(words.distinct, pattern))
            for name, pattern in CHARACTER_CLASSES.items()
        },
    )


def _repeated_window_mask(text_word_codes: np.ndarray) -> np.ndarray:
    # Codes are never shared between texts, so a window that crosses a text boundary is never repeated.
    windows = factorize_rows(
        text_word_codes[:-2], text_word_codes[1:-1], text_word_codes[2:]
    )
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    mask = np.zeros(len(text_word_codes), bool)
    mask[starts] = mask[starts + 1] = mask[starts + 2] = True
    return mask


def statistics_to_ratios(statistics: pa.StructArray) -> np.ndarray:
    """Convert the statistics to length-normalized ratios, with one row per text."""
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    words = counts["n_words"] + _PRIOR_WORDS
    chars = counts["word_chars"] + _PRIOR_WORDS * _PRIOR_WORD_CHARS
    return np.column_stack(
        [
            np.log(chars / words),
            *(counts[name] / chars for name in CHARACTER_CLASSES),
            (counts["n_words"] - counts["n_distinct_words"]) / words,
            counts["n_stutters"] / words,
            counts["n_repeat_words"] / words,
            counts["n_dup_lines"] / (counts["n_lines"] + 1),
        ]
    )
