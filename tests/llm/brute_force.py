"""Naive reference implementations of the text operators."""

import hashlib
import re
import string
import struct
from collections import Counter
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from panelrates.llm.tokenizing import get_tokenizer_path

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def rule_statistics(text):
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def ids_of(name, text):
    return tuple(tokenizer(name).encode(text or "", add_special_tokens=False).ids)


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def get_shingles(text, size):
    words = split_words((text or "").translate(_ASCII_LOWER))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def component_minima(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(rows, shingle_size):
    """Cluster by all-pairs Jaccard similarity, returning each row's ID, shingle count and its cluster's smallest ID."""
    sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    return [
        (doc_id, len(sets[doc_id]), min_id)
        for doc_id, min_id in component_minima(sets, edges).items()
    ]


def find_base_secrets(text):
    """Return (kind, start, end) for each match of the three base rules, sorted by start and then rule order."""
    rules = {
        "assign": (
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            1,
            8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def min_bin_count(lengths, capacity, loads=()):
    """Return the minimum number of bins needed to pack the items, using exhaustive search."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    packings = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate([*loads, 0])
    }
    return min(
        min_bin_count(rest, capacity, p)
        for p in {tuple(sorted(p)) for p in packings if max(p) <= capacity}
    )
