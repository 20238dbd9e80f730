"""Identifier pattern rules: validation and normalisation.

Rules are ``(rule_id, label, pattern)`` with Java regular expressions.  A
rule is unusable when its pattern is null, does not compile, or can match
the empty string.  Validation runs inside Spark: ``try_reflect`` compiles
each pattern with ``java.util.regex.Pattern`` and yields null when that
fails, so a bad rule is quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notespark.functions.text import BLANK

REJECT_REASONS = ("null_pattern", "invalid_pattern", "matches_empty")


def _classified(patterns: DataFrame) -> DataFrame:
    pattern = F.col("pattern")
    compiled = F.expr("try_reflect('java.util.regex.Pattern', 'compile', pattern)")
    reason = (F.when(pattern.isNull(), "null_pattern")
              .when(compiled.isNull(), "invalid_pattern")
              # rlike finds a match anywhere; on '' only an empty match can succeed.
              .when(F.expr("'' rlike pattern"), "matches_empty"))
    return patterns.select(F.col("rule_id").cast("int").alias("rule_id"),
                           F.col("label").cast("string").alias("label"),
                           F.col("pattern").cast("string").alias("pattern")) \
        .withColumn("reason", reason)


def load_phi_rules(patterns: DataFrame) -> DataFrame:
    """One usable rule per distinct ``(label, pattern)``, with its smallest ``rule_id``.

    Labels are trimmed and upper-cased; patterns are kept byte for byte.
    """
    return (_classified(patterns).where(F.col("reason").isNull())
            .select("rule_id", F.upper(F.trim("label", F.lit(BLANK))).alias("label"), "pattern")
            .groupBy("label", "pattern").agg(F.min("rule_id").alias("rule_id"))
            .select("rule_id", "label", "pattern"))


def phi_rule_rejects(patterns: DataFrame) -> DataFrame:
    """Every unusable input row, unchanged, with the first reason that applies."""
    return (_classified(patterns).where(F.col("reason").isNotNull())
            .select("rule_id", "label", "pattern", "reason"))
