"""Find credentials in texts through a trigram inverted index.

Every rule is a regular expression.  From its syntax tree follows a Boolean query
over trigrams that any match must contain: all of some segments, each by one of its
alternatives, each alternative with all its trigrams.  The index lists, for each
trigram that some rule asks for, the documents containing it.  Intersecting these
postings leaves the candidates of a rule, and only those are searched with the
expression itself.  A rule without mandatory trigrams is searched in every document.

Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import row_key, text_of

#: An expression's fixed part is spelled out to at most so many strings; beyond, the query gets weaker, never wrong.
MAX_ALTERNATIVES = 64
#: Trigrams of one alternative, each a bit of a long.
MAX_TRIGRAMS = 60


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has at least ``min_chars`` characters.

    ``tail`` is a group inside a lookahead at the end of the pattern that belongs to the
    span, though the search for the next match starts before it.
    """

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    min_chars: int = 1
    tail: int | None = None

    @property
    def java(self) -> str:
        return ("(?i)" if self.ignore_case else "") + self.pattern


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ignore_case=True, group=2, min_chars=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: For redaction also credentials whose keyword a match with too short a value has used up, as in ``token=token: hunter22``.
#: Only the keyword is consumed, so that every keyword is tried; ``tail`` is the rest of the span.
REDACTED = (*RULES, Rule(
    "follows", r"""(password|passwd|secret|token|api_?key)(?=(["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}))""",
    ignore_case=True, tail=2))


def _strings(op, arg) -> set[str] | None:
    """All strings a node can match, or None where they are too many to list."""
    if op is sre.LITERAL:
        return {chr(arg)}
    if op is sre.AT:
        return {""}
    if op is sre.IN and len(arg) <= 4 and all(o is sre.LITERAL for o, _ in arg):
        return {chr(a) for _, a in arg}
    if op is sre.SUBPATTERN:
        return _joined(arg[-1])
    if op is sre.BRANCH:
        parts = [_joined(x) for x in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is sre.MAX_REPEAT and arg[:2] == (0, 1):
        inner = _joined(arg[2])
        return None if inner is None else inner | {""}
    return None


def _joined(items) -> set[str] | None:
    found = {""}
    for op, arg in items:
        part = _strings(op, arg)
        if part is None or len(found) * len(part) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a in found for b in part}
    return found


def _segments(items) -> list[set[str]]:
    """The runs of an expression that can be spelled out; a match holds one string of each."""
    done, run = [], {""}
    for op, arg in items:
        part = _strings(op, arg)
        if part is not None and len(run) * len(part) <= MAX_ALTERNATIVES:
            run = {a + b for a in run for b in part}
            continue
        done, run = [*done, run], {""}
        if part is not None:
            run = part
        elif op is sre.SUBPATTERN:
            done += _segments(arg[-1])
        elif op is sre.MAX_REPEAT and arg[0] > 0:
            done += _segments(arg[2])
    return [*done, run]


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams (in lower case) that every match of ``pattern`` contains.

    A list of segments, all required; each is a list of alternatives, one required;
    each is a set of trigrams, all required.  Empty if nothing is mandatory.
    """
    query = []
    for strings in _segments(sre_parser.parse(pattern)):
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in map(str.lower, strings)}
        least = [s for s in sets if not any(other < s for other in sets)]
        if frozenset() not in least:
            query.append(sorted(least, key=sorted))
    return query


def trigram_postings(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """The index: a row (trigram, key) for each of ``trigrams`` that a text contains, in any case."""
    folded = F.lower(F.col(text))
    present = F.array(*[F.when(F.contains(folded, F.lit(t)), F.lit(t)) for t in trigrams])
    return docs.select(F.explode(F.array_compact(present)).alias("trigram"), key)


def candidates(postings: DataFrame, key: str, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """Intersect postings: per key the kinds (``kinds``) whose trigram query it meets."""
    terms = [(trigram, kind, s, a, 1 << i, (1 << min(len(alternative), MAX_TRIGRAMS)) - 1, len(query))
             for kind, query in queries.items() for s, segment in enumerate(query)
             for a, alternative in enumerate(segment)
             for i, trigram in enumerate(sorted(alternative)[:MAX_TRIGRAMS])]
    asked = postings.sparkSession.createDataFrame(
        terms, "trigram string, kind string, segment int, alternative int, bit long, full long, segments int")
    met = (postings.repartition(key).join(F.broadcast(asked), "trigram")
           .groupBy(key, "kind", "segments", "segment", "alternative", "full").agg(F.bit_or("bit").alias("bits"))
           .where("bits = full"))
    return (met.groupBy(key, "kind", "segments").agg(F.count_distinct("segment").alias("met"))
            .where("met = segments").groupBy(key).agg(F.collect_set("kind").alias("kinds")))


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches as structs (start, rank, end, kind), in code points, end exclusive."""
    pattern = F.lit(rule.java)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = F.split(text, rule.java, -1)
    tails = F.regexp_extract_all(text, pattern, F.lit(rule.tail)) if rule.tail else None
    steps = F.transform(found, lambda m, i: F.struct(
        F.length(gaps[i]).alias("gap"), F.length(m).alias("chars"), F.length(kept[i]).alias("kept"),
        (F.length(tails[i]) if rule.tail else F.lit(0)).alias("tail")))
    kind = "array<struct<start:int,rank:int,end:int,kind:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(acc, s):
        begin = acc["at"] + s["gap"]
        end = begin + s["chars"]
        span = F.array(F.struct(begin.alias("start"), F.lit(order).alias("rank"), (end + s["tail"]).alias("end"),
                                F.lit(rule.kind).alias("kind"))).cast(kind)
        return F.struct(end.alias("at"), F.when(s["kept"] >= rule.min_chars, F.concat(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))

    return F.when(F.rlike(text, pattern), F.aggregate(steps, start, step, lambda acc: acc["spans"])) \
        .otherwise(F.array().cast(kind))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: every span (start, rank, end, kind) by start, then rule order.

    Null and empty texts have no spans, repeated rows each keep theirs, and an empty
    table stays empty.  Other columns pass through, except that a column named
    ``secrets`` is replaced.  Spans of different kinds may overlap.
    """
    keyed = docs.withColumn("__key", row_key(id_column, text_column))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    if queries:
        trigrams = sorted({t for q in queries.values() for s in q for a in s for t in a})
        found = candidates(trigram_postings(keyed, "__key", text_column, trigrams), "__key", queries)
        keyed = keyed.join(found.withColumnRenamed("kinds", "__kinds").hint("shuffle_hash"), "__key", "left")
    text = text_of(text_column)
    spans = []
    for order, rule in enumerate(rules):
        matched = _matches(text, rule, order)
        if rule.kind in queries:
            matched = F.when(F.array_contains("__kinds", rule.kind), matched)
        spans.append(F.coalesce(matched, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")))
    return keyed.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("__key", "__kinds")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one or more marks in a row."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc, s):
        before = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        return F.when(s["end"] <= acc["at"], acc).otherwise(
            F.struct(s["end"].alias("at"), F.concat(acc["out"], before, F.lit(mark)).alias("out")))

    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
