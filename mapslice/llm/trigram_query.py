"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the syntax tree from Python's
``re`` module. Trigrams are lowercase ASCII. When in doubt the query is relaxed, so there are no false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from functools import reduce
from itertools import product
from re import _constants as nodes
from re import _parser as parser
from typing import NamedTuple

# Disjunctive normal form: a text satisfies a query if it contains every trigram of at least one alternative.
Query = frozenset[frozenset[str]]
ANY_TEXT: Query = frozenset([frozenset()])

_MAX_CLASS = 8
_MAX_STRINGS = 16
_MAX_ALTERNATIVES = 64
_EMPTY_STRING_SET = frozenset([""])
_JAVA_INCOMPATIBLE_SYNTAX = re.compile(
    r"&&|\\v|\[\^?\]|\[(?:[^]\\]|\\.)*\[|\(\?[a-z]*[ux]"
)


class _RegexInfo(NamedTuple):
    """The strings that a subpattern matches: either the exact set, or their prefixes, suffixes and trigram query."""

    exact: frozenset[str] | None = None
    starts: frozenset[str] = _EMPTY_STRING_SET
    ends: frozenset[str] = _EMPTY_STRING_SET
    query: Query = ANY_TEXT


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies.

    Returns ``ANY_TEXT`` if no trigram is required or the syntax is unsupported.
    """
    if _JAVA_INCOMPATIBLE_SYNTAX.search(pattern):
        return ANY_TEXT
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            tree = parser.parse(pattern)
    except re.error:
        return ANY_TEXT
    return _to_inexact(_analyse_sequence(tree)).query


def _or_queries(queries: Iterable[Query]) -> Query:
    alternatives = frozenset().union(*queries)
    return frozenset(
        clause
        for clause in alternatives
        if not any(other < clause for other in alternatives)
    )


def _and_queries(first: Query, second: Query) -> Query:
    if len(first) * len(second) > _MAX_ALTERNATIVES:
        return max(first, second, key=lambda query: min(map(len, query)))
    return _or_queries(frozenset([a | b]) for a, b in product(first, second))


def _query_from_strings(strings: Iterable[str]) -> Query:
    return _or_queries(
        frozenset([frozenset(text[i : i + 3] for i in range(len(text) - 2))])
        for text in strings
    )


def _cross_concat(prefixes: Iterable[str], suffixes: Iterable[str]) -> frozenset[str]:
    return frozenset(prefix + suffix for prefix, suffix in product(prefixes, suffixes))


def _cap_strings(strings: Iterable[str]) -> frozenset[str]:
    strings = frozenset(strings)
    return strings if len(strings) <= _MAX_STRINGS else _EMPTY_STRING_SET


def _to_inexact(info: _RegexInfo) -> _RegexInfo:
    """Replace the exact strings with their trigram query and two-character prefixes and suffixes."""
    if info.exact is None:
        return info
    texts = info.exact
    return _RegexInfo(
        None,
        _cap_strings(text[:2] for text in texts),
        _cap_strings(text[-2:] for text in texts),
        _query_from_strings(texts),
    )


def _analyse_concat(first: _RegexInfo, second: _RegexInfo) -> _RegexInfo:
    if (
        first.exact
        and second.exact
        and len(first.exact) * len(second.exact) <= _MAX_STRINGS
    ):
        return _RegexInfo(_cross_concat(first.exact, second.exact))
    left = _to_inexact(first)
    right = _to_inexact(second)
    prefixes = (
        _cap_strings(text[:2] for text in _cross_concat(first.exact, right.starts))
        if first.exact
        else left.starts
    )
    suffixes = (
        _cap_strings(text[-2:] for text in _cross_concat(left.ends, second.exact))
        if second.exact
        else right.ends
    )
    boundary_query = _query_from_strings(
        _cap_strings(_cross_concat(left.ends, right.starts))
    )
    return _RegexInfo(
        None,
        prefixes,
        suffixes,
        _and_queries(_and_queries(left.query, right.query), boundary_query),
    )


def _analyse_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(branch.exact for branch in branches):
        return _RegexInfo(frozenset().union(*(branch.exact for branch in branches)))
    _, prefixes, suffixes, queries = zip(*map(_to_inexact, branches))
    return _RegexInfo(
        None,
        _cap_strings(frozenset().union(*prefixes)),
        _cap_strings(frozenset().union(*suffixes)),
        _or_queries(queries),
    )


def _analyse_char_class(members: list) -> _RegexInfo:
    if any(kind not in (nodes.LITERAL, nodes.RANGE) for kind, _ in members):
        return _RegexInfo()
    bounds = [
        value if kind is nodes.RANGE else (value, value) for kind, value in members
    ]
    if any(high > 0x7F for _, high in bounds):
        return _RegexInfo()
    chars = frozenset(
        chr(code).lower() for low, high in bounds for code in range(low, high + 1)
    )
    return _RegexInfo(chars if len(chars) <= _MAX_CLASS else None)


def _analyse_repeat(min_count: int, max_count: int, item: _RegexInfo) -> _RegexInfo:
    if min_count == 0:
        return (
            _analyse_alternation([item, _RegexInfo(_EMPTY_STRING_SET)])
            if max_count == 1
            else _RegexInfo()
        )
    # Unroll at most five repetitions; any longer match both starts and ends with them.
    unrolled = reduce(_analyse_concat, [item] * min(min_count, 5))
    return unrolled if min_count == max_count <= 5 else _to_inexact(unrolled)


def _analyse_sequence(tree: Iterable) -> _RegexInfo:
    return reduce(
        _analyse_concat,
        (_analyse_node(kind, value) for kind, value in tree),
        _RegexInfo(_EMPTY_STRING_SET),
    )


def _analyse_node(kind, value) -> _RegexInfo:
    match kind:
        case nodes.LITERAL:
            return _analyse_char_class([(kind, value)])
        case nodes.IN:
            return _analyse_char_class(value)
        case nodes.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case nodes.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case nodes.ATOMIC_GROUP:
            return _analyse_sequence(value)
        case nodes.MAX_REPEAT | nodes.MIN_REPEAT | nodes.POSSESSIVE_REPEAT:
            return _analyse_repeat(value[0], value[1], _analyse_sequence(value[2]))
        case nodes.AT | nodes.ASSERT | nodes.ASSERT_NOT:
            return _RegexInfo(_EMPTY_STRING_SET)
    return _RegexInfo()
