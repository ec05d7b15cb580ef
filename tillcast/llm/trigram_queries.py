"""Derive the trigrams that a text must contain to match a regular expression (Cox, 2012).

A query is a trigram, or an ``AllOf`` or ``AnyOf`` of subqueries. Queries apply to lowercased text and can produce false
positives but never false negatives. Unsupported syntax is treated as matching everything.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of exact strings to track. Beyond this, the strings collected so far become a required subquery.
_MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class AllOf:
    parts: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple[Query, ...]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(())

# A subpattern is represented by the small set of exact strings it can match, or otherwise by a query.
_PatternInfo = set[str] | Query


def trigram_query(pattern: str) -> Query:
    """Build a query that any text matching ``pattern`` must satisfy, or ``MATCH_ALL`` if no trigram is required.

    Syntax that Java and Python parse differently, such as ``\\p{L}`` or nested classes, also returns ``MATCH_ALL``.
    """
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else {trigram for part in query.parts for trigram in trigrams_in(part)}
    )


def _analyze_sequence(elements: Iterable[tuple]) -> _PatternInfo:
    exact_strings, required = {""}, []
    for opcode, argument in elements:
        info = _analyze_element(opcode, argument)
        if not isinstance(info, set):
            exact_strings, required = {""}, [*required, exact_strings, info]
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            exact_strings, required = info, [*required, exact_strings]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_element(opcode: object, argument) -> _PatternInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_characters([argument])
        case syntax.IN:
            if (syntax.LITERAL, ord("[")) in argument:
                raise ValueError("Java may read a nested class here")
            all_literals = all(
                member_opcode is syntax.LITERAL for member_opcode, _ in argument
            )
            return (
                _analyze_characters([code_point for _, code_point in argument])
                if all_literals
                else MATCH_ALL
            )
        case syntax.SUBPATTERN:
            _, flags, _, body = argument
            return MATCH_ALL if flags & re.UNICODE else _analyze_sequence(body)
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in argument[1]]
            all_exact = all(isinstance(branch, set) for branch in branches)
            return (
                set().union(*branches)
                if all_exact
                else _any_of(map(_as_query, branches))
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats = argument[0]
            max_repeats = argument[1]
            body_info = _analyze_sequence(argument[2])
            if (min_repeats, max_repeats) == (0, 1) and isinstance(body_info, set):
                return body_info | {""}
            return _as_query(body_info) if min_repeats else MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_characters(code_points: list[int]) -> _PatternInfo:
    """Return a small character set in lowercase, or ``MATCH_ALL`` if it is too large or unsupported.

    Only printable ASCII is supported, because lowercasing other letters can depend on the surrounding characters.
    """
    is_supported = len(code_points) <= _MAX_EXACT_STRINGS and all(
        0x20 <= code_point < 0x7F for code_point in code_points
    )
    return (
        {chr(code_point).lower() for code_point in code_points}
        if is_supported
        else MATCH_ALL
    )


def _as_query(description: _PatternInfo) -> Query:
    if not isinstance(description, set):
        return description
    minimal_strings = [
        string
        for string in sorted(description)
        if not any(other in string for other in description - {string})
    ]
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in minimal_strings
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts[0] if len(parts) == 1 else AnyOf(parts)
