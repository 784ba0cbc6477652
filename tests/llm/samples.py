"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from panelrates.runtime import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words \n",
    "12 345 !!! ...",
    "It's a dog's life, isn't it?! WE'LL see; 'd 'S a.b,c:d",
    " no break  em line \x85next\x1c\x1f 　 ​",
    "İSTANBUL ΟΔΟΣ Straße ǅ é é ́mark K 가",
    "漢字とかな 😀😀 \U0001d400 नमस्ते مرحبا \x00 nul ﻿ �",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|>. <|endof text|>",
    "line\n\n\nline\r\nline\n \n  line\n\n line  \nline",
]


def prose(
    seed,
    n_words,
    syllables=("ba", "ne", "ti", "lo", "ku", "ra", "mi", "so", "de", "fa", "gi", "ho"),
):
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def junk(seed, n_words):
    """Generate low-quality text by corrupting prose in one of four ways, selected by ``seed``."""
    words = prose(seed, n_words).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[: n_words // 10] for _ in range(10)),
    ][seed % 4]


def make_edge_case_rows():
    """Return (ID, text) rows with nulls, blanks, unusual characters, a very long text, and duplicate IDs and rows."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (100, prose(0, 200_000)),
        (101, prose(1, 80)),
        (102, prose(1, 80)),
    ]
    return [
        *rows,
        (101, prose(1, 80)),
        (101, prose(2, 80)),
        (None, prose(3, 80)),
        (None, None),
        (2**62, "last"),
    ]


def documents(spark, rows, *extra_columns):
    """Create a multi-partition DataFrame of IDs and texts, adding ``extra_columns`` to test for name collisions."""
    df = create_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def read_table_rows(folder, name="documents"):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
