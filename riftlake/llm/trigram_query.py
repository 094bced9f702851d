"""Which character trigrams a text must hold before a regular expression can match it."""

from __future__ import annotations

from re import _constants as tokens
from re import _parser as parser

# Longest list of literal spellings followed through a pattern before it is cut.
MOST_SPELLINGS = 64

# A query is a set of alternatives; each is a set of trigrams that must all occur.
# The query {frozenset()} is always true.
Query = frozenset[frozenset[str]]


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def required_trigrams(pattern: str) -> Query:
    """The trigram query of `pattern`, in lower case: any text with a match, lower-cased, holds all
    trigrams of at least one alternative.

    Literal stretches are spelled out, optional and alternative parts included. Where the pattern
    allows too many spellings (classes, repetition), the stretch ends and its trigrams are taken.
    """
    done: list[Query] = []
    spellings = _follow(parser.parse(pattern), {""}, done)
    done.append(frozenset(trigrams(s) for s in spellings))
    return _all_of(done)


def _follow(items, spellings: set[str], done: list[Query]) -> set[str]:
    """Extends `spellings` by `items`; stretches that end on the way go to `done`."""
    for op, arg in items:
        more = _spell(op, arg)
        if op is tokens.SUBPATTERN and more is None:
            spellings = _follow(arg[3], spellings, done)
        elif more is not None and len(spellings) * len(more) <= MOST_SPELLINGS:
            spellings = {s + m for s in spellings for m in more}
        else:
            done.append(frozenset(trigrams(s) for s in spellings))
            spellings = {""}
            if op is tokens.MAX_REPEAT and arg[0] > 0:
                done.append(_inner(arg[2]))
            elif op is tokens.BRANCH:
                done.append(frozenset().union(*(_inner(branch) for branch in arg[1])))
    return spellings


def _inner(items) -> Query:
    done: list[Query] = []
    done.append(frozenset(trigrams(s) for s in _follow(items, {""}, done)))
    return _all_of(done)


def _spell(op, arg) -> set[str] | None:
    """All texts that one part of a pattern can match, or None when there are too many."""
    if op is tokens.LITERAL:
        return {chr(arg).lower()}
    if op is tokens.AT:
        return {""}
    if op is tokens.SUBPATTERN:
        return _spell_all(arg[3])
    if op is tokens.BRANCH:
        branches = [_spell_all(branch) for branch in arg[1]]
        return None if None in branches else set().union(*branches)
    if op is tokens.IN and len(arg) <= 4 and all(kind is tokens.LITERAL for kind, _ in arg):
        return {chr(code).lower() for _, code in arg}
    if op is tokens.MAX_REPEAT and arg[1] == 1:
        once = _spell_all(arg[2])
        return once if once is None or arg[0] == 1 else once | {""}
    return None


def _spell_all(items) -> set[str] | None:
    spellings = {""}
    for op, arg in items:
        more = _spell(op, arg)
        if more is None or len(spellings) * len(more) > MOST_SPELLINGS:
            return None
        spellings = {s + m for s in spellings for m in more}
    return spellings


def _all_of(queries: list[Query]) -> Query:
    """One query that holds when all of `queries` hold; alternatives implied by shorter ones go."""
    result: Query = frozenset([frozenset()])
    for query in queries:
        if len(result) * len(query) <= MOST_SPELLINGS:  # leaving a condition out only adds candidates
            result = frozenset(a | b for a in result for b in query)
    return frozenset(a for a in result if not any(b < a for b in result))




def is_selective(query: Query) -> bool:
    """Whether `query` rules anything out."""
    return frozenset() not in query
