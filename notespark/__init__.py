"""notespark: annotate large collections of clinical notes with Spark.

The library cuts notes into sections, sentences and word tokens, finds
identifying information with pattern rules and term lists, masks it, and
delivers the results as DataFrames, tables or database-ready CSV files.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
