"""Personal data in texts, found by rules and by a boosted classifier.

Rules find well-formed addresses and numbers.  Broader patterns propose more
spans, which may overlap; boosted trees judge them by their form and the words
before them, and those over a calibrated threshold are added.  The trees learn
from the rules: spans that a rule has checked are rewritten in forms that it
misses, and count as personal.  Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import saved

KINDS = ("email", "ip", "card", "phone")
# The well-formed patterns. Possessive repeats and the look-behinds change no match; they keep long runs of characters linear.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
# Broad patterns and the kind of what they propose: an address written out, and numbers in groups.
PROPOSALS = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?[(\[{]? ?(?:@|at) ?[)\]}]? ?[a-z0-9-]++(?: ?[(\[{]? ?(?:\.|dot) ?[)\]}]? ?[a-z0-9-]++){0,3}?(?: ?[(\[{]? ?(?:\.|dot) ?[)\]}]? ?(?:com|net|org|edu|info|io|de|fr|es|uk))++(?![a-z0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,10}+(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){11,18}+(?![0-9])",
}
# What a rule's span looks like in forms that the rule misses: at and dot written out, no plus or no country code, dots in a card's number.
MISSED: dict[str, list[Callable[[Column], Column]]] = {
    "email": [
        lambda s: F.concat(F.substring_index(s, "@", 1), F.lit(" at "), F.replace(F.substring_index(s, "@", -1), F.lit("."), F.lit(" dot "))),
        lambda s: F.concat(F.substring_index(s, "@", 1), F.lit(" [at] "), F.replace(F.substring_index(s, "@", -1), F.lit("."), F.lit(" [dot] "))),
        lambda s: F.replace(s, F.lit("@"), F.lit(" (at) ")),
    ],
    "phone": [lambda s: F.regexp_replace(s, r"^\+", ""), lambda s: F.regexp_replace(s, r"^\+[0-9]{1,3}[ .-]+", "")],
    "card": [lambda s: F.regexp_replace(F.regexp_replace(s, "[^0-9]", ""), "([0-9]{4})(?=[0-9])", "$1.")],
}
WRITTEN_OUT = r"(?i)[(\[{] ?at ?[)\]}]|[ )\]}]dot[ (\[{]|[(\[{] ?dot ?[)\]}]"
# Characters before a span in which a word can announce it.
CONTEXT = 40
ANNOUNCES = r"(?i)(?:phone|call|tel|fax|mobile|contact|card|visa|credit|payment|account|e-?mail|mail|write to|reach)"
# A leading plus is the phone rule's own condition, so it is no feature: the trees would only repeat the rule.
FEATURES: dict[str, Callable[[Column, Column], Column]] = {
    "length": lambda s, c: F.length(F.replace(s, F.lit("+"), F.lit(""))),
    "digits": lambda s, c: F.length(F.regexp_replace(s, "[^0-9]", "")),
    "groups": lambda s, c: F.size(F.split(F.trim(F.regexp_replace(s, "[^0-9]+", " ")), " ")),
    "first_digit": lambda s, c: F.ascii(F.regexp_replace(s, "[^0-9]", "")),
    "parentheses": lambda s, c: s.contains("("),
    "dots": lambda s, c: F.length(s) - F.length(F.replace(s, F.lit("."), F.lit(""))),
    "at_sign": lambda s, c: s.contains("@"),
    "written_out": lambda s, c: s.rlike(WRITTEN_OUT),
    "check_digit": lambda s, c: valid("card", s),
    "announced": lambda s, c: c.rlike(ANNOUNCES),
    "in_word": lambda s, c: c.rlike(r"[\p{L}\p{N}=_\"-]$"),
}


def spans(text: Column, pattern: str) -> Column:
    """Array of (start, stop, match, before) for the matches of ``pattern``, in code points; ``before`` is what precedes a match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("match"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"))
    none = F.array().cast("array<struct<start:int,stop:int,match:string,before:string>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        stop = start + F.length(x["match"])
        span = F.struct(start.alias("start"), stop.alias("stop"), x["match"].alias("match"), F.right(x["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # Most texts have no match, and are then read once only.
    return F.when(F.size(found) == 0, none).otherwise(F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"]))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = lambda d, i: F.when((i % 2) == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))
    value = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: doubled(F.coalesce(d.try_cast("int"), F.lit(0)), i)), F.lit(0), lambda a, b: a + b
    )
    return value % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """Whether a match of a rule is one by its numbers, too."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def rule_spans(text: Column, kind: str) -> Column:
    """The spans of one kind that the rules find."""
    return F.filter(spans(text, RULES[kind]), lambda x: valid(kind, x["match"]))


def _meets(x: Column, others: Column) -> Column:
    return F.exists(others, lambda y: (x["start"] < y["stop"]) & (y["start"] < x["stop"]))


def _features(x: Column) -> dict[str, Column]:
    return {name: make(x["match"], x["before"]).cast("double") for name, make in FEATURES.items()}


def _form(kind: str, match: Column) -> Column:
    """How a span is written: the lengths of its groups of digits, or whether an address is written out."""
    if kind == "email":
        return match.rlike(WRITTEN_OUT).cast("string")
    return F.regexp_replace(F.trim(F.regexp_replace(match, "[^0-9]+", " ")), "[0-9]", "0")


def training_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, label, features...) of spans in ``docs`` (doc_id, text) such as only the trees can find.

    Personal are the rules' spans, rewritten in forms that the rules miss.  Not
    personal are proposals that meet no span of their kind.  Those written like a
    rewritten span are left out, as they may well be personal, unless they are of
    another kind or a card's number with a wrong check digit.
    """
    text = F.col("text")
    # Patterns cost far more than what they find, so every text is read once for all kinds.
    by_rule, proposed = {k: f"{k}_rules" for k in KINDS}, {k: f"{k}_proposed" for k in PROPOSALS}
    read = saved(docs.select("doc_id", *(rule_spans(text, k).alias(c) for k, c in by_rule.items()), *(spans(text, PROPOSALS[k]).alias(c) for k, c in proposed.items())))
    parts = []
    for kind, pattern in PROPOSALS.items():
        rewritten = F.transform(by_rule[kind], lambda x: F.transform(F.array(*(make(x["match"]) for make in MISSED[kind])), lambda s: F.struct(s.alias("match"), x["before"].alias("before"))))
        personal = read.select("doc_id", F.explode(F.flatten(rewritten)).alias("x")).where(F.col("x.match").rlike(f"^(?:{pattern})$") & ~F.col("x.match").startswith("+"))
        others = F.concat(*(c for k, c in by_rule.items() if k != kind))
        found = read.select("doc_id", F.col(by_rule[kind]).alias("rules"), others.alias("others"), F.explode(proposed[kind]).alias("x")).where(~_meets(F.col("x"), F.col("rules")))
        unsure = ~_meets(F.col("x"), F.col("others")) & (valid("card", F.col("x.match")) if kind == "card" else F.lit(True))
        found = found.withColumn("form", F.when(unsure, _form(kind, F.col("x.match"))))
        rest = found.join(personal.select(_form(kind, F.col("x.match")).alias("form")).distinct(), "form", "left_anti")
        parts += [rows.select("doc_id", F.lit(label).alias("label"), *(v.alias(k) for k, v in _features(F.col("x")).items())) for label, rows in ((1.0, personal), (0.0, rest))]
    return reduce(DataFrame.union, parts)


def tree_score(model: GBTClassificationModel, values: dict[str, Column]) -> Column:
    """The margin of boosted trees as one expression; positive means personal."""
    names = list(FEATURES)

    def walk(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(values[names[split.featureIndex()]] <= float(split.threshold()), walk(node.leftChild())).otherwise(walk(node.rightChild()))

    return reduce(lambda a, b: a + b, (walk(tree._call_java("rootNode")) * weight for tree, weight in zip(model.trees, model.treeWeights)))


def fit(docs: DataFrame, precision: float = 0.95, trees: int = 10, seed: int = 5) -> tuple[GBTClassificationModel, float] | None:
    """Fit the classifier on the proposed spans of all documents and calibrate its threshold on them.

    For the threshold, each half of the documents is judged by trees fitted on the
    other half.  It is the lowest margin from which on the spans reach ``precision``.
    None if the documents hold no spans of either label.
    """
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(training_spans(docs.where("text is not null").select("doc_id", "text"))).select("label", "features", "doc_id")
    rows = saved(rows.select("label", "features", (F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(2)) == 0).alias("half")))
    labels = {(r["label"], r["half"]): r["count"] for r in rows.groupBy("label", "half").count().collect()}
    if {label for label, _ in labels} != {0.0, 1.0}:
        return None
    # Spans are few and small. Trees exchange sums between all partitions at every level, so nearly empty ones would only cost files.
    rows = rows.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, sum(labels.values()) // 100_000))
    trained = lambda some: GBTClassifier(maxIter=trees, maxDepth=3, seed=seed).fit(some)
    judged = [trained(rows.where(F.col("half") != half)).transform(rows.where(F.col("half") == half)) for half in (False, True) if {(0.0, not half), (1.0, not half)} <= set(labels)]
    threshold, right, n = float("inf"), 0.0, 0
    if judged:
        scored = reduce(DataFrame.union, judged).select("label", (F.floor(vector_to_array("rawPrediction")[1] * 1000) / 1000).alias("margin"))
        for row in scored.groupBy("margin").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("margin")).collect():
            right, n = right + row["right"], n + row["n"]
            if right >= precision * n:
                threshold = row["margin"]
    return trained(rows), threshold


def find_personal_data(docs: DataFrame, fitted: tuple[GBTClassificationModel, float] | None) -> DataFrame:
    """Spans of personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, rules, spans``: arrays of ``(kind, start, stop)`` with the kind's
    place in ``KINDS``, sorted; offsets are code points.  ``rules`` holds what
    the rules find, ``spans`` that and what the ``fitted`` classifier adds where
    the rules find nothing; what it adds may overlap.  Null and empty texts have no spans.  Each row is judged
    for itself, so repeated rows agree.
    """
    text = F.coalesce("text", F.lit(""))
    apart = lambda x: ~F.exists("rules", lambda y: (x["start"] < y["stop"]) & (y["start"] < x["stop"]))
    place = lambda found, i: F.transform(found, lambda x: F.struct(F.lit(i).alias("kind"), x["start"].alias("start"), x["stop"].alias("stop")))
    rules = F.concat(*(place(rule_spans(text, kind), i) for i, kind in enumerate(KINDS)))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.array_sort(rules).alias("rules"))
    if fitted is None:
        return rows.select("doc_id", "rules", F.col("rules").alias("spans"))
    model, threshold = fitted
    added = [
        place(F.filter(spans(F.col("text"), pattern), lambda x: apart(x) & (tree_score(model, _features(x)) >= threshold)), KINDS.index(kind))
        for kind, pattern in PROPOSALS.items()
    ]
    return rows.select("doc_id", "rules", F.array_sort(F.array_union("rules", F.concat(*added))).alias("spans"))
