"""Secret detection: regular expressions verified on the candidates of a trigram index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlake.llm.trigram_query import is_selective, required_trigrams


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts when its group `group` has `least` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    # The length stands in the pattern: shorter runs hold no match, and text is full of them.
    Rule("hex", r"[0-9a-f]{16,}"),
)

MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def candidates(docs: DataFrame, rules: Sequence[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that can match a rule by their trigrams: `candidate_id` and the `rules` by number.

    The index holds a posting (trigram, document) for every trigram that some rule asks for. A
    rule's alternatives are sets of trigrams; a document is a candidate when the postings of all
    trigrams of an alternative contain it. Rules without mandatory trigrams are not looked up.
    """
    asked = [(number, choice, trigram, len(alternative))
             for number, rule in enumerate(rules) if is_selective(query := required_trigrams(rule.pattern))
             for choice, alternative in enumerate(sorted(query, key=sorted)) for trigram in sorted(alternative)]
    spark = docs.sparkSession
    lookup = spark.createDataFrame(asked, "rule int, choice int, trigram string, needed int")
    wanted = sorted({trigram for _, _, trigram, _ in asked}) or ["\0\0\0"]
    # A lookahead finds overlapping trigrams in one pass over the text.
    pattern = "(?=(" + "|".join("".join(f"\\x{{{ord(c):x}}}" for c in trigram) for trigram in wanted) + "))"
    postings = (docs.select(F.col(id_col).alias("candidate_id"), F.array_distinct(
        F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(pattern), F.lit(1))).alias("trigrams"))
        .select("candidate_id", F.explode_outer("trigrams").alias("trigram")))
    return (postings.join(F.broadcast(lookup), "trigram")
            .groupBy("candidate_id", "rule", "choice", "needed").agg(F.count_distinct("trigram").alias("found"))
            .where("found = needed")
            .groupBy("candidate_id").agg(F.collect_set("rule").alias("rules")))


def spans_of(text: Column, rule: Rule) -> Column:
    """Places of a rule's matches in `text`, leftmost first and without overlap, as
    array<struct<start, end>> in code points."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    # What stands between the matches gives their distances.
    pieces = F.arrays_zip(F.split(text, rule.pattern).alias("before"), found.alias("match"), parts.alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["before"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        kept = F.length(piece["part"]) >= rule.least
        here = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], here)).otherwise(done["spans"])
                        .alias("spans"))

    spans = F.aggregate(pieces, start, step, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(start["spans"])


LABELLED = "array<struct<start:int,rule:int,end:int,kind:string>>"


def _labelled(spans: Column, number: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(number), s["end"], F.lit(kind))).cast(LABELLED)


def _count(spans: Column, number: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["rule"] == number)).cast("long")


def joined(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES,
                  base: Sequence[Rule] = BASE_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in each document.

    Returns one row per input row: the id column, `n_<kind>` for every base rule, `base_sha256`
    (digest of the base spans), and `spans`, all of them as `kind:start:end`, comma-joined in order
    of start and then of the rules. Null text counts as empty, other columns are ignored. Rows that
    repeat an id are candidates together and verified one by one; rows without an id are verified
    against every rule.
    """
    found = candidates(docs, rules, id_col, text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    checked = texts.join(found, F.col("id") == F.col("candidate_id"), "left")
    labelled = []
    for number, rule in enumerate(rules):
        spans = _labelled(spans_of(F.col("text"), rule), number, rule.kind)
        if is_selective(required_trigrams(rule.pattern)):
            look = F.col("id").isNull() | F.coalesce(F.array_contains("rules", number), F.lit(False))
            spans = F.when(look, spans).otherwise(F.array().cast(LABELLED))
        labelled.append(spans)
    numbers = [number for number, rule in enumerate(rules) if rule in base]
    spans = checked.select("id", F.array_sort(F.concat(*labelled)).alias("all"))
    spans = spans.withColumn("base", F.filter("all", lambda s: s["rule"].isin(numbers)))
    counts = [_count(F.col("base"), n).alias(f"n_{rules[n].kind}") for n in numbers]
    return spans.select(F.col("id").alias(id_col), *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.col("all")).alias("spans"))
