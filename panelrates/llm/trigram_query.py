"""Derive the trigrams that a text must contain to match a regular expression (based on Cox, 2012).

A query is a trigram, or an ``AllOf`` or ``AnyOf`` of subqueries. It is evaluated against the lowercased text and may
produce false positives, but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern's exact matches are enumerated only while there are at most this many.
_MAX_STRINGS = 32
_MAX_CLASS_SIZE = 6


@dataclass(frozen=True)
class AllOf:
    """A conjunction: every subquery must match."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction: at least one subquery must match."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())
# The result of analyzing a subpattern: either all the strings it can match, or a query that its matches satisfy.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a Java regex, or ``MATCH_ALL`` if it requires no trigrams or uses Java-specific syntax."""
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    flattened = frozenset().union(
        *(part.parts if isinstance(part, AllOf) else [part] for part in parts)
    )
    return next(iter(flattened)) if len(flattened) == 1 else AllOf(flattened)


def _any_of(parts: Iterable[Query]) -> Query:
    distinct = frozenset(parts)
    if MATCH_ALL in distinct:
        return MATCH_ALL
    return next(iter(distinct)) if len(distinct) == 1 else AnyOf(distinct)


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    segments, strings = [], {""}
    for match_info in map(_analyze_item, items):
        if not isinstance(match_info, set):
            segments, strings = [*segments, strings, match_info], {""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            segments, strings = [*segments, strings], match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return _all_of(map(_as_query, [*segments, strings])) if segments else strings


def _analyze_item(item: tuple) -> _MatchInfo:
    match item:
        case syntax.LITERAL, _:
            return _analyze_character_class([item])
        case syntax.IN, members:
            if (syntax.LITERAL, ord("[")) in members:
                raise ValueError("Java may read a class within this class")
            return _analyze_character_class(members)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.SUBPATTERN, (_, flags, _, subpattern) if not flags & re.UNICODE:
            return _analyze_sequence(subpattern)
        case syntax.BRANCH, (_, branches):
            alternatives = [_analyze_sequence(branch) for branch in branches]
            if all(isinstance(alternative, set) for alternative in alternatives):
                return set().union(*alternatives)
            return _any_of(map(_as_query, alternatives))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            match_info = _analyze_sequence(subpattern)
            if max_count == 1 and isinstance(match_info, set):
                return match_info if min_count else match_info | {""}
            return _as_query(match_info) if min_count else MATCH_ALL
    return MATCH_ALL


def _analyze_character_class(members: list[tuple]) -> _MatchInfo:
    """Enumerate a character class. Only printable ASCII is expanded, as other characters have ambiguous case mappings."""
    if any(
        opcode is not syntax.LITERAL or not 0x20 <= value < 0x7F
        for opcode, value in members
    ):
        return MATCH_ALL
    characters = {chr(value).lower() for _, value in members}
    return characters if len(characters) <= _MAX_CLASS_SIZE else MATCH_ALL
