"""Secret search through an inverted index of trigrams.

From each rule's regular expression follows a Boolean query: alternatives, each a set of trigrams that any
match must contain.  The index lists, for every trigram some rule asks for, the documents that contain it.
Intersecting these lists gives each rule's candidates, and only they are searched with the expression.  Rules
whose expression may match without any trigram (a bare run of hex digits) search every text.

Everything is built-in column expressions.  Null texts count as empty.  Each row of ``docs`` gives one result;
rows that share a doc_id share candidates, and each is searched on its own text.  Extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodwise.llm.common import let, whole_text


@dataclass(frozen=True)
class Rule:
    """``pattern`` has no look-around, anchors or back-references; a match counts if ``group`` is long enough."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


#: the kinds every search reports
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: further credentials with public, fixed formats
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
)

#: a gap in a literal: anything may stand there
GAP = "\0"
MAX_ALTERNATIVES = 64


def _literals(tokens) -> list[str]:
    """The literal texts a parsed expression can match, with gaps for what is not spelled out."""
    found = [""]
    for op, value in tokens:
        name = str(op)
        if name == "LITERAL":
            parts = [chr(value)]
        elif name == "SUBPATTERN":
            parts = _literals(value[-1])
        elif name == "BRANCH":
            parts = [text for branch in value[1] for text in _literals(branch)]
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            parts = [chr(code) for _, code in value]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            parts = ["", *_literals(value[2])]
        elif name == "MAX_REPEAT" and value[0] > 0:
            parts = [text + GAP for text in _literals(value[2])]
        else:
            parts = [GAP]
        if len(found) * len(parts) > MAX_ALTERNATIVES:
            parts = [GAP]  # a weaker query, still met by every match
        found = [a + b for a, b in product(found, parts)]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: every match contains all trigrams of one of them.

    Empty when some match may contain none, so that the rule has to read every text.
    """
    options = set()
    for literal in _literals(_parser.parse(pattern)):
        runs = literal.lower().split(GAP)
        options.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in options:
        return []
    return sorted((o for o in options if not any(other < o for other in options)), key=sorted)


def build_index(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Postings (trigram, doc_id) for the trigrams that the rules ask for."""
    wanted = sorted({t for rule in rules for option in trigram_query(rule.pattern) for t in option})
    found = let(
        F.lower(whole_text()),
        lambda text: F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in wanted])),
    )
    return docs.select("doc_id", F.explode(found).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): the rules whose query a document's postings satisfy.

    The query table is as small as the rule list.  Postings are counted per document before they are
    shuffled, so a trigram that occurs everywhere never gathers in one task.
    """
    rows = [
        (rule.kind, number, len(option), trigram)
        for rule in rules
        for number, option in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(option)
    ]
    query = index.sparkSession.createDataFrame(rows, "kind string, option int, size int, trigram string")
    return (
        index.join(F.broadcast(query), "trigram")
        .groupBy("doc_id", "kind", "option", "size")
        .agg(F.count_distinct("trigram").alias("n"))
        .where(F.col("n") == F.col("size"))
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches as (start, order, kind, end), in code points.

    The texts between and in the matches give every position in one pass over the text.
    """

    def positions(between: Column, matches: Column, checked: Column) -> Column:
        step = F.zip_with(
            F.slice(between, 1, F.size(matches)),
            F.zip_with(matches, checked, lambda m, c: F.struct(F.length(m).alias("m"), F.length(c).alias("c"))),
            lambda b, x: F.struct(F.length(b).alias("b"), x["m"].alias("m"), x["c"].alias("c")),
        )
        none = F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int>>")
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

        def add(a: Column, x: Column) -> Column:
            begin = a["at"] + x["b"]
            span = F.struct(
                begin.alias("start"),
                F.lit(order).alias("kind_order"),
                F.lit(rule.kind).alias("kind"),
                (begin + x["m"]).alias("end"),
            )
            kept = F.when(x["c"] >= rule.min_length, F.array_append(a["spans"], span)).otherwise(a["spans"])
            return F.struct((begin + x["m"]).alias("at"), kept.alias("spans"))

        return F.aggregate(step, start, add, lambda a: a["spans"])

    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    return let(
        whole,
        lambda m: positions(
            F.split(text, rule.pattern, -1), m, m if not rule.group else F.regexp_extract_all(text, pattern, F.lit(rule.group))
        ),
    )


def _listed(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def find_secrets(docs: DataFrame, more_rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """One row per row of ``docs``: counts per base kind, a digest of the base spans, and all spans in order."""
    rules = BASE_RULES + tuple(more_rules)
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    found = candidates(build_index(docs, indexed), indexed).withColumnRenamed("doc_id", "_id")
    rows = docs.select("doc_id", whole_text().alias("text"))
    rows = rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]), "left")

    none = F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int>>")
    text = F.col("text")
    per_rule = [
        F.when(F.array_contains("kinds", rule.kind), _spans(text, rule, i)).otherwise(none)
        if rule in indexed
        else _spans(text, rule, i)
        for i, rule in enumerate(rules)
    ]
    spans = rows.select("doc_id", F.sort_array(F.flatten(F.array(*per_rule))).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind_order"] < len(BASE_RULES))
    return spans.select(
        "doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
