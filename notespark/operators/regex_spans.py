"""Identifier spans found by pattern rules.

Each rule yields its leftmost, non-overlapping matches, left to right,
with Java regex semantics; matches of different rules may overlap.  The
validated rule set is small by nature, so it is turned into one regex
expression per rule with the pattern as a literal: Spark compiles each
pattern once per task and the notes are never joined to the rules.  Rule
sets beyond ``MAX_RULES_PER_PASS`` are applied in several passes whose
results are unioned.

A match's end offset is the running sum of the lengths of the text
between matches and of the matches themselves, so offsets count code
points.

Most notes hold no match of most rules.  Where a pattern demands a certain text, such as the
"@" of a mail address, notes without that text are not searched for it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notespark.functions.text import running_sums
from notespark.sources.notes import annotatable

# Rules folded into one projection; more rules mean more passes.
MAX_RULES_PER_PASS = 64
SPAN_SCHEMA = "doc_id BIGINT, layer STRING, label STRING, span_begin INT, span_end INT, span_text STRING"
REGEX_LAYER = "regex"
PIECES_TYPE = "array<struct<rule_id:int,label:string,pieces:array<struct<gap:int,text:string>>>>"
# One item of a simple pattern: a plain character, or a class, shorthand, anchor or bracket; then how often it occurs.
PATTERN_ITEM = re.compile(r"(?:(?P<plain>\\[^A-Za-z0-9\s]|[^\\\[\](){}?*+.^$|])|\\[dDwWsSbB]|\\[pP]\{\w+\}|\[(?:\\.|[^\[\]\\])+\]|[.^$]"
                          r"|(?P<open>\((?:\?:|(?!\?)))|(?P<close>\)))(?P<times>(?:[?*+]|\{\d+(?:,\d*)?\})[?+]?)?")


def demanded_text(pattern: str) -> str:
    """The longest text that every match of ``pattern`` certainly holds; empty where that is not plain to see.

    Groups are passed over, and patterns with alternatives, flags, look-around or references give the empty text."""
    found, depth, at = [""], 0, 0
    while at < len(pattern):
        item = PATTERN_ITEM.match(pattern, at)
        if not item:
            return ""
        depth += bool(item["open"]) - bool(item["close"])
        if item["plain"] and not item["times"] and not depth:
            found[-1] += item["plain"][-1]
        else:
            found.append("")
        at = item.end()
    return max(found, key=len)


def rule_match_columns(text: Column, pattern: str) -> tuple[Column, Column]:
    """Matches of one rule and the lengths of the text pieces around them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    if demanded := demanded_text(pattern):
        matches = F.when(F.contains(text, F.lit(demanded)), matches).otherwise(F.array().cast("array<string>"))
    gap_lens = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    return matches, gap_lens


def rule_pieces(matches: Column, gap_lens: Column, rule_id: int, label: str) -> Column:
    """One rule's matches with the length of the text before each, as an array of one struct.

    A rule without a match gives an empty array.  ``matches`` and ``gap_lens`` must
    be materialised columns, so that each is evaluated once per note.  An empty match
    at the start of a text has no gap of its own and gets one of length 0."""
    gaps = F.when(F.size(gap_lens) > F.size(matches), gap_lens).otherwise(F.concat(F.array(F.lit(0)), gap_lens))
    pieces = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("text")))
    rule = F.struct(F.lit(rule_id).alias("rule_id"), F.lit(label).alias("label"), pieces.alias("pieces"))
    return F.when(F.size(matches) > 0, F.array(rule)).otherwise(F.array().cast(PIECES_TYPE))


def collect_rules(rules: DataFrame) -> list[tuple[int, str, str]]:
    """The validated rules as ``(rule_id, label, pattern)``."""
    return [(r.rule_id, r.label, r.pattern) for r in
            rules.select("rule_id", "label", "pattern").orderBy("rule_id", "label").collect()]


def rule_match_rows(notes: DataFrame, rules: DataFrame) -> DataFrame:
    """Every match of every rule: ``doc_id, rule_id, label, span_begin, span_end, span_text``.

    Identical spans of different rules are all kept.  Empty matches, which a pattern
    such as a look-ahead can give, are no spans.
    """
    src = annotatable(notes).select("doc_id", "text")
    rule_list = collect_rules(rules)
    passes = []
    for start in range(0, len(rule_list), MAX_RULES_PER_PASS):
        chunk = rule_list[start:start + MAX_RULES_PER_PASS]
        cols = []
        for i, (_, _, pattern) in enumerate(chunk):
            m, _ = rule_match_columns(F.col("text"), pattern)
            cols.append(m.alias(f"m{i}"))
        found_m = src.select("doc_id", "text", *cols)
        gaps = []
        for i, (_, _, pattern) in enumerate(chunk):
            _, g = rule_match_columns(F.col("text"), pattern)
            gaps.append(F.when(F.size(f"m{i}") > 0, g).alias(f"g{i}"))
        raw = found_m.select("doc_id", *[f"m{i}" for i in range(len(chunk))], *gaps)
        arrays = [rule_pieces(F.col(f"m{i}"), F.col(f"g{i}"), rid, label)
                  for i, (rid, label, _) in enumerate(chunk)]
        found = raw.select("doc_id", F.explode_outer(F.flatten(F.array(*arrays))).alias("rule"))
        # A match ends where the texts before it and the matches so far end.
        ends = running_sums(F.col("rule.pieces"), lambda m: m["gap"] + F.length(m["text"]))
        placed = found.select("doc_id", "rule.rule_id", "rule.label", F.explode_outer(F.zip_with(
            "rule.pieces", ends, lambda m, end: F.struct(m["text"].alias("text"), end.alias("end")))).alias("m"))
        passes.append(placed.where(F.length("m.text") > 0).select(
            "doc_id", "rule_id", "label", (F.col("m.end") - F.length("m.text")).alias("span_begin"),
            F.col("m.end").alias("span_end"), F.col("m.text").alias("span_text")))
    if not passes:
        return src.sparkSession.createDataFrame(
            [], "doc_id BIGINT, rule_id INT, label STRING, span_begin INT, span_end INT, span_text STRING")
    out = passes[0]
    for p in passes[1:]:
        out = out.unionByName(p)
    return out


def annotate_regex(notes: DataFrame, rules: DataFrame) -> DataFrame:
    """Identifier spans, one row per distinct ``(doc_id, label, span_begin, span_end)``.

    The span text follows from the offsets, so distinct rows are distinct
    keys; a hash aggregate on the whole row avoids sorting.
    """
    return (rule_match_rows(notes, rules)
            .select("doc_id", F.lit(REGEX_LAYER).alias("layer"), "label",
                    "span_begin", "span_end", "span_text")
            .distinct())


# DuckDB SQL over ``note_events`` and ``phi_patterns`` views: pattern spans.
# DuckDB evaluates the patterns with RE2, which agrees with Java regexes
# for the plain character-class patterns used in rule sets; a pattern RE2
# cannot parse makes the statement fail rather than count as invalid.
REGEX_SPANS_SQL = r"""
WITH rules AS (
  SELECT upper(trim(label, ' ' || chr(9) || chr(13) || chr(10))) AS label, pattern, min(rule_id) AS rule_id
  FROM phi_patterns WHERE pattern IS NOT NULL AND NOT regexp_matches('', pattern)
  GROUP BY 1, 2),
notes AS (SELECT DISTINCT row_id AS doc_id, text FROM note_events
          WHERE text IS NOT NULL AND length(text) > 0),
found AS (
  SELECT doc_id, rule_id, label, regexp_extract_all(text, pattern) AS ms,
         string_split_regex(text, pattern) AS gs
  FROM notes, rules),
rows AS (
  SELECT doc_id, rule_id, label, unnest(range(len(ms))) AS i, unnest(ms) AS m,
         unnest(gs[1:len(ms)]) AS g FROM found),
placed AS (
  SELECT doc_id, rule_id, label, m,
         sum(length(g) + length(m)) OVER (PARTITION BY doc_id, rule_id ORDER BY i
                                          ROWS UNBOUNDED PRECEDING) AS e
  FROM rows)
SELECT DISTINCT CAST(doc_id AS BIGINT) AS doc_id, 'regex' AS layer, label,
       CAST(e - length(m) AS INTEGER) AS span_begin, CAST(e AS INTEGER) AS span_end, m AS span_text
FROM placed
"""
