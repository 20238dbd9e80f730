"""Streaming de-identification of dictation text files landing in a folder.

The file source records in the query checkpoint which files each batch
read, so every file is processed once, also across restarts.  A batch
numbers its lines, masks them with the batch operators, and writes the
masked lines into ``batch_id=<n>`` under the output folder with
overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from notespark.operators.deid import apply_groups, phi_groups
from notespark.operators.phi_rules import load_phi_rules
from notespark.operators.phi_terms import load_phi_terms
from notespark.session import checkpoint_root


def text_line_stream(spark: SparkSession, folder: str, max_files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.text(folder)


def stream_text_lines_deidentify(stream: DataFrame, phi_patterns: DataFrame, phi_terms: DataFrame,
                                 output_folder: str, checkpoint: str,
                                 trigger_once: bool = False) -> StreamingQuery:
    """Mask every line of every new file and write the masked lines as text."""
    rules, terms = load_phi_rules(phi_patterns), load_phi_terms(phi_terms)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(batch.sparkSession)
        lines = batch.select(F.monotonically_increasing_id().alias("doc_id"),
                             F.lit(None).cast("int").alias("doc_type"),
                             F.col("value").alias("text")).checkpoint(eager=True)
        masked = apply_groups(lines, phi_groups(lines, rules, terms))
        masked.select("text").write.mode("overwrite").option("lineSep", "\n") \
            .text(f"{output_folder.rstrip('/')}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_masked_lines(spark: SparkSession, output_folder: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", True) \
        .text(output_folder).select(F.col("value").alias("text"))
