"""A trigram inverted index, with Boolean queries derived from regular expressions.

Any text that matches `AKIA[A-Z0-9]+` contains the trigrams `aki` and `kia`, so only documents in both
posting lists need scanning (Cox, "Regular Expression Matching with a Trigram Index", 2012). The index is
lowercased and queries use only ASCII, so a query may give false positives, but never false negatives.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern that matches more distinct strings than this is treated as a wildcard.
MAX_EXACT_STRINGS = 8
CHUNK_BYTES = 1 << 16

# Syntax that Python parses but Spark interprets differently: nested and intersected character classes,
# vertical whitespace, and the Unicode case and comments flags.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[\^?\]?(\\.|[^]\\])*(\[|&&)|\\v|\(\?[a-z-]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of `terms` if `needs_all`, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[str | TrigramQuery]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds_for(self, hashes: Column) -> Column:
        conditions = [
            (
                F.array_contains(hashes, _hash_trigram(term))
                if isinstance(term, str)
                else term.holds_for(hashes)
            )
            for term in self.terms
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every match of `pattern` satisfies, or `MATCH_ALL` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyze_concatenation(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Index (`doc_id`, `text`) rows, returning one row per `trigram` (a hash of three bytes) and `doc_id`.

    Persist the index for repeated searches of the same corpus. Otherwise a search's filter on `trigram`
    is pushed down below the shuffle, and only the requested postings are built.
    """
    return (
        documents.selectExpr("doc_id", "binary(lower(text)) AS data")
        .withColumn(
            "start",
            F.expr(f"explode(sequence(1, greatest(length(data), 1), {CHUNK_BYTES}))"),
        )
        .selectExpr("doc_id", f"substring(data, start, {CHUNK_BYTES + 2}) AS chunk")
        .withColumn(
            "start",
            F.expr(
                "explode(IF(length(chunk) > 2, sequence(1, length(chunk) - 2), NULL))"
            ),
        )
        .selectExpr("hash(substring(chunk, start, 3)) AS trigram", "doc_id")
        .distinct()
    )


def search(postings: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return each matching `doc_id` with the keys of its matched queries as `hits`. No query may be `MATCH_ALL`.

    Grouping by document evaluates all posting list intersections and unions at once, so a trigram
    that appears in every document does not cause skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    hits = [
        F.when(query.holds_for(F.col("codes")), F.lit(key))
        for key, query in queries.items()
    ]
    return (
        postings.filter(
            F.col("trigram").isin(
                [_hash_trigram(trigram) for trigram in query_trigrams]
            )
        )
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("codes"))
        .select(
            "doc_id", F.array_compact(F.array(*hits).cast("array<int>")).alias("hits")
        )
        .filter("size(hits) > 0")
    )


def _hash_trigram(trigram: str) -> Column:
    return F.expr(f"hash(X'{trigram.encode().hex()}')")


def _analyze_concatenation(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a node sequence matches, or a query for its required trigrams if there are too many."""
    exact_strings, completed = {""}, []
    for part in (_part(*node) for node in nodes):
        if isinstance(part, TrigramQuery):
            exact_strings, completed = {""}, [*completed, exact_strings, part]
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            exact_strings, completed = part, [*completed, exact_strings]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_to_query, [*completed, exact_strings]))
        if completed
        else exact_strings
    )


def _part(opcode: object, value: object) -> set[str] | TrigramQuery:
    match opcode, value:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            return _analyze_alternation([_part(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_concatenation(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, subpattern):
            return _analyze_concatenation(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, _analyze_concatenation(subpattern)])
            # Repetitions beyond the third add no new trigrams.
            first_repeats = _analyze_concatenation(list(subpattern) * min(min_count, 3))
            return (
                first_repeats
                if min_count == max_count <= 3
                else _to_query(first_repeats)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_to_query, branches))


def _to_query(part: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(part, TrigramQuery):
        return part
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in part
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in queries)
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    branches = frozenset(queries)
    if MATCH_ALL in branches:
        return MATCH_ALL
    return next(iter(branches)) if len(branches) == 1 else TrigramQuery(False, branches)
