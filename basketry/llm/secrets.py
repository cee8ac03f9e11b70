"""Passwords, keys and tokens left in texts.

Each rule is a regular expression. The three-letter strings that any match
must hold form a Boolean query over an inverted index of the documents, and
only documents that satisfy it are searched with the expression. Rules
without such strings search every text.

Everything runs as DataFrame operations; no text leaves the JVM.
"""

from __future__ import annotations

import re
import re._constants as token
import re._parser
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import whole_text
from basketry.session import new_run_folder


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count when its ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


#: Rules every scan has, in the order their names are listed at equal starts.
BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]+", 0, 24),
]

#: What may stand between the lines of a key, in quoted mail or source code, and a key's characters, with escapes like \n.
_GAP, _KEY = r"""[\s"'>|,#*+]*+""", r"[A-Za-z0-9+/\\]"
_LINE, _REST = rf"(?<!=){_GAP}{_KEY}{{16,}}+={{0,2}}+", rf"(?<!=){_GAP}{_KEY}++={{0,2}}+"
#: All up to the END line. Where that is missing: headers, long lines and a shorter last one, or what is left of a text cut in the first line.
#: Possessive repeats keep Java's stack flat on keys of any length.
_KEY_BODY = (
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:\\[nr])*+(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]++)*+(?:(?:{_LINE})++(?:{_REST})?+|{_REST}(?![\s\S]))?+)"
)

#: Formats with a fixed mark of their own.
FORMAT_RULES = [
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams; every match holds all trigrams of one of them.

    An empty set among them means that nothing is certain, so the rule has to
    search every text.
    """

    def flush(state: tuple[frozenset, str]) -> tuple[frozenset, str]:
        held, run = state
        return held | {run[i : i + 3] for i in range(len(run) - 2)}, ""

    def follow(states: set, tree) -> set:
        for kind, value in tree:
            if kind is token.LITERAL:
                states = {(held, run + chr(value).lower()) for held, run in states}
            elif kind is token.SUBPATTERN:
                states = follow(states, value[3])
            elif kind is token.IN and len(value) <= 8 and all(k is token.LITERAL for k, _ in value):
                states = set().union(*(follow(states, [one]) for one in value))
            elif kind is token.BRANCH:
                states = set().union(*(follow(states, branch) for branch in value[1]))
            elif kind is token.MAX_REPEAT and value[:2] == (0, 1):
                states = states | follow(states, value[2])
            elif kind is token.MAX_REPEAT and value[0] > 0:
                states = {flush(s) for s in follow(states, value[2])}
            else:
                states = {flush(s) for s in states}
        return states

    found = {flush(s)[0] for s in follow({(frozenset(), "")}, re._parser.parse(pattern))}
    return sorted((x for x in found if not any(y < x for y in found)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams in ``docs`` (doc_id, text)."""
    wanted = F.array(*[F.lit(t) for t in trigrams]) if trigrams else F.array().cast("array<string>")
    texts = docs.select("doc_id", F.lower(whole_text()).alias("_small"))
    return texts.select(F.explode(F.filter(wanted, lambda t: F.contains(F.col("_small"), t))).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc_id, kinds): the rules whose Boolean query a document's postings satisfy."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query: list[frozenset[str]]) -> Column:
        parts = [reduce(lambda a, b: a & b, [F.array_contains("held", t) for t in sorted(part)]) for part in query]
        return reduce(lambda a, b: a | b, parts)

    kinds = F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()])
    return held.select("doc_id", F.array_compact(kinds).alias("kinds")).filter(F.size("kinds") > 0)


def _blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each has items.

    A fold copies its result at every step. Folding blocks, then the items of
    each, keeps that short in texts with very many matches.
    """
    width = F.ceil(F.sqrt(F.size(items))).cast("int")
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda start: F.slice(items, start, width))


def _with_starts(blocks: Column, end: Callable[[Column, Column], Column]) -> Column:
    """Pairs (at, items) of each block with the place where it begins; ``end`` tells where a block begun at a place ends."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def follow(done: Column, items: Column) -> Column:
        return F.struct(end(done["at"], items).alias("at"), F.array_append(done["starts"], done["at"]).alias("starts"))

    starts = F.aggregate(blocks, start, follow, lambda done: done["starts"])
    return F.zip_with(starts, blocks, lambda at, items: F.struct(at.alias("at"), items.alias("items")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches: what lies between matches gives each one's place."""
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )
    # The last gap has no match after it, so its match and value are null.
    sizes = F.transform(
        parts,
        lambda part: F.struct(
            F.length(part["gap"]).alias("gap"),
            F.coalesce(F.length(part["match"]), F.lit(0)).alias("match"),
            F.coalesce(F.length(part["value"]) >= rule.shortest, F.lit(False)).alias("counts"),
        ),
    )

    def end(at: Column, items: Column) -> Column:
        return F.aggregate(items, at, lambda at, part: at + part["gap"] + part["match"])

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + part["gap"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + part["match"]).alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(part["counts"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((begin + part["match"]).alias("at"), spans.alias("spans"))

    def place(block: Column) -> Column:
        start = F.struct(block["at"].alias("at"), F.array().cast(_SPAN).alias("spans"))
        return F.aggregate(block["items"], start, add, lambda done: done["spans"])

    placed = _once(sizes, lambda all_sizes: _once(_blocks(all_sizes), lambda blocks: _with_starts(blocks, end)))
    return F.flatten(F.transform(placed, place))


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``secrets`` to ``docs`` (doc_id, text): spans (start, rank, end, kind) by start, then by the rules' order.

    Positions are in code points, the end exclusive. Matches of one rule do
    not overlap; those of different rules may. Null and empty texts have an
    empty list; rows that repeat an id are searched each. The candidates are
    written to the run's folder first, so that the join knows their size.
    """
    rules = BASE_RULES + FORMAT_RULES if rules is None else rules
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if all(q)}
    spark = docs.sparkSession
    text, none = whole_text(), F.array().cast(_SPAN)
    if indexed:
        trigrams = sorted({t for q in indexed.values() for part in q for t in part})
        folder = new_run_folder(spark, "secret-candidates")
        candidates(trigram_index(docs, trigrams), indexed).write.parquet(folder)
        found = spark.read.parquet(folder).withColumnRenamed("doc_id", "_candidate")
        docs = docs.drop("secrets", "_kinds").join(found.withColumnRenamed("kinds", "_kinds"), F.col("doc_id") == F.col("_candidate"), "left")
    spans = []
    for rank, rule in enumerate(rules):
        if rule.kind in indexed:
            maybe = F.array_contains("_kinds", rule.kind)
        else:
            # A run of one character class is long enough or not; this spares the texts without a long one.
            run = re.fullmatch(r"(\[[^]]+])\+", rule.pattern)
            maybe = text.rlike(f"{run[1]}{{{rule.shortest}}}" if run else rule.pattern)
        spans.append(F.when(maybe, _spans(text, rule, rank)).otherwise(none))
    return docs.withColumn("secrets", F.array_sort(F.concat(none, *spans))).drop("_candidate", "_kinds")


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace each secret found by ``find_secrets`` in ``text`` by ``mark`` and drop ``secrets``; overlapping ones give one mark."""
    text = F.col("text")

    def end(at: Column, spans: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(spans, lambda s: s["end"])))

    def clean_block(block: Column) -> Column:
        # Only the block's own stretch of the text is searched for the places of its spans.
        stretch = F.substring(text, block["at"] + 1, F.element_at(block["items"], -1)["start"] - block["at"])
        return _once(stretch, lambda own: clean_spans(own, block))

    def clean_spans(own: Column, block: Column) -> Column:
        start = F.struct(block["at"].alias("at"), F.array().cast("array<string>").alias("parts"))

        def cut(done: Column, span: Column) -> Column:
            before = F.concat(F.substring(own, done["at"] - block["at"] + 1, span["start"] - done["at"]), F.lit(mark))
            parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(before))).otherwise(done["parts"])
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

        return F.aggregate(block["items"], start, cut, lambda done: F.array_join(done["parts"], ""))

    blocks = _once(_blocks(F.col("secrets")), lambda b: _with_starts(b, end))
    rest = F.substring(text, end(F.lit(0), F.col("secrets")) + 1, F.length(text))
    clean = F.when(F.size("secrets") > 0, F.concat(F.array_join(F.transform(blocks, clean_block), ""), rest)).otherwise(text)
    return docs.withColumn("text", clean).drop("secrets")
