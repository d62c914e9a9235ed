"""Secrets in documents, found through a trigram index.

Each rule's regular expression is turned into a Boolean query over trigrams that
any match must hold. An inverted index lists, for the trigrams of all queries,
the documents that have them. Only documents that satisfy a rule's query are
searched with its expression. A rule without mandatory trigrams searches all.
"""

from __future__ import annotations

import functools
import itertools
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import KEY, row_key, store


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how many characters a group of the match must have."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: ``hex`` and ``access`` state their least length in the pattern: a longest run is found at the same place either way.
RULES = (
    Rule("assign", r"""(?iu:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

_MOST_STRINGS = 64

#: Letters beyond ASCII that are another case of an ASCII letter, and that letter
_OTHER_CASES = ("\u017f\u0131\u0130\u212a", "siik")


def _strings(parsed) -> set[str] | None:
    """All strings, in lower case, that a part of an expression matches, or None if they are many."""
    found = {""}
    for op, value in parsed:
        name, options = str(op), None
        if name == "LITERAL":
            options = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            options = _strings(value[-1])
        elif name == "BRANCH":
            parts = [_strings(p) for p in value[1]]
            options = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and value[1] == 1:
            options = _strings(value[2])
            options = options if options is None or value[0] else options | {""}
        if options is None or len(found) * len(options) > _MOST_STRINGS:
            return None
        found = {a + b for a, b in itertools.product(found, options)}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What any match needs: of every entry one alternative, and of that all trigrams. Empty: no trigram is mandatory."""
    query, run = [], {""}

    def close(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            options = {tuple(sorted({s[i:i + 3] for i in range(len(s) - 2)})) for s in strings}
            needed = [set(o) for o in options]
            query.append(sorted(sorted(o) for o in needed if not any(other < o for other in needed)))

    def walk(parsed) -> None:
        nonlocal run
        for item in parsed:
            options = _strings([item])
            if options is not None and len(run) * len(options) <= _MOST_STRINGS:
                run = {a + b for a, b in itertools.product(run, options)}
                continue
            close(run)
            run = {""}
            if str(item[0]) == "SUBPATTERN":
                walk(item[1][-1])
            elif str(item[0]) == "MAX_REPEAT" and item[1][0]:
                walk(item[1][2])
                close(run)
                run = {""}

    walk(regex_parser.parse(pattern))
    close(run)
    return query


def _holds(query: list[list[list[str]]]) -> Column:
    """Whether a document's trigrams (the column ``have``) satisfy a query."""
    def every(trigrams: list[str]) -> Column:
        return F.size(F.array_intersect("have", F.array(*map(F.lit, trigrams)))) == len(trigrams)

    return functools.reduce(Column.__and__, (functools.reduce(Column.__or__, map(every, entry)) for entry in query))


def _spans(rule: Rule, number: int) -> Column:
    """Matches in ``_text`` as (start, kind's number, end), in characters; the text between matches gives the places."""
    text, pattern = F.col("_text"), F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["before"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.char_length(x["value"]) >= max(1, rule.least),
                                                F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every match of the rules in every whole text.

    Returns one row per input row: the id and ``secrets``, an array of (start,
    kind, end) in order of start and then of the rules; ``kind`` is the rule's
    number and places count characters, the end exclusive. Matches of a rule
    don't overlap and are found from the left; those with too short a value are
    dropped. Null and empty texts have none, equal rows give equal results, and
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col), text.alias("_text"), *row_key(id_col, text))
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for entry in query for option in entry for t in option})
    if trigrams:
        lowered = docs.select(*KEY, F.lower(F.translate("_text", *_OTHER_CASES)).alias("_lower"))
        has = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("_lower"), t))
        postings = store(lowered.select(F.explode(has).alias("trigram"), *KEY), "trigrams")
        flags = [_holds(query).alias(f"_rule{i}") for i, query in enumerate(queries) if query]
        candidates = postings.groupBy(*KEY).agg(F.collect_set("trigram").alias("have")).select(*KEY, *flags)
        candidates = candidates.filter(functools.reduce(
            Column.__or__, (F.col(f"_rule{i}") for i, query in enumerate(queries) if query)))
        docs = docs.join(candidates.hint("shuffle_hash"), KEY, "left")
    found = []
    for i, (rule, query) in enumerate(zip(rules, queries)):
        spans = _spans(rule, i)
        found.append(F.when(F.col(f"_rule{i}"), spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))
                     if query else spans)
    return docs.select(id_col, F.array_sort(F.concat(*found)).alias("secrets"))


def span_text(rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a row as text: kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    return F.array_join(F.transform("secrets", lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
