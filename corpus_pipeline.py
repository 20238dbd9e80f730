"""Turns the raw documents of a table folder into packed training sequences.

Each stage reads what the one before it wrote:

1. language: documents without a recognisable language go;
2. near copies: one document of each group of near copies stays;
3. benchmark: documents that hold a benchmark item go;
4. secrets: secrets inside texts are masked;
5. packing: texts become token pieces packed into sequences.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from notespark.llm.decontamination import drop_leaks
from notespark.llm.language_id import keep_known_languages
from notespark.llm.packing import pack_texts
from notespark.llm.secret_scan import mask_secrets
from notespark.llm.simhash import drop_near_copies
from notespark.llm.storage import table, written


ARROW_ROWS, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"
"""Rows that a Python worker gets at once; documents can be long."""


def small_batches(stage):
    """``stage`` with the session set to small batches, which must last until its result is written."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(ARROW_ROWS, BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


@small_batches
def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are null or have no letter; an empty table stays empty."""
    return keep_known_languages(docs)


@small_batches
def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, also among repeated or null ids."""
    return drop_near_copies(docs)


@small_batches
def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops each row whose own text holds a benchmark item; null and empty texts hold none."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


@small_batches
def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets; all rows stay, null and empty texts as they are."""
    return mask_secrets(docs)


@small_batches
def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of all rows; a null or empty text is an end mark alone."""
    return pack_texts(docs, keep_ids=True)


STAGES = [("language", language), ("near copies", near_copies), ("benchmark", benchmark), ("secrets", secrets),
          ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again.

    Returns the pieces of all training sequences with their token ids: those of one
    ``sequence_id``, in order of ``offset``, are one sequence.  The session's batch size
    is as before afterwards."""
    before = spark.conf.get(ARROW_ROWS)
    docs = table(spark, sf_dir, "documents")
    try:
        for _, stage in STAGES:
            docs = written(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(ARROW_ROWS, before)
    return docs
