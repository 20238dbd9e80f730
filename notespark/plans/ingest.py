"""Loading note exports of differing layouts into one typed table.

Files bind by the names in their own header.  Records that cannot be read as their
columns' types are set aside with a reason instead of stopping the load.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notespark.sinks.tables import replace_tables
from notespark.sources.catalog import checked_table_name
from notespark.sources.csv import DATE_FORMAT, NOTE_EXPORT_TYPES, NULL_MARKER, READ_TIMESTAMP_FORMAT
from notespark.sources.notes import one_per_key

BROKEN = "_broken_record"
REJECTED = "file string, reason string, record map<string,string>"


def header_of(spark: SparkSession, file) -> tuple[str, ...]:
    """Column names in the first line of a CSV file, in lower case; reads no further."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        plain = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine() or ""
    finally:
        stream.close()
    return tuple(name.strip().strip('"').lower() for name in line.lstrip("\ufeff").split(","))


def files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files of a folder, by their columns; empty files are left out."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = defaultdict(list)
    for status in path.getFileSystem(conf).listStatus(path):
        file = status.getPath()
        if status.isFile() and status.getLen() and file.getName()[0] not in "._":
            header = header_of(spark, file)
            if header != ("",):
                found[header].append(file.toString())
    return found


def tried(c: Column, type_name: str) -> Column:
    """The value as its type, or null where it does not fit."""
    if type_name == "date":
        return F.try_to_timestamp(c, F.lit(DATE_FORMAT)).cast("date")
    if type_name == "timestamp":
        return F.try_to_timestamp(c, F.lit(READ_TIMESTAMP_FORMAT))
    return c.try_cast(type_name)


def read_layout(spark: SparkSession, header: tuple[str, ...], files: list[str], types: dict[str, str], key: str) -> DataFrame:
    """Records of files with equal columns: typed ``note``, ``file``, ``record`` as read, and ``reason`` where it is unreadable."""
    if key not in header or len(set(header)) < len(header):
        raise ValueError(f"{files[0]}: needs the column {key} and no column twice, has {', '.join(header)}")
    schema = ", ".join(f"`{c}` string" for c in [*header, BROKEN])
    raw = spark.read.schema(schema).option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"') \
        .option("lineSep", "\n").option("nullValue", NULL_MARKER).option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", BROKEN).option("enforceSchema", True).csv(files)
    values = {c: tried(F.col(f"`{c}`"), t) if c in header else F.lit(None).cast(t) for c, t in types.items()}
    misfits = [F.when(F.col(f"`{c}`").isNotNull() & values[c].isNull(), F.lit(f"{c} is no {types[c]}")) for c in header if c in types]
    reason = F.coalesce(F.when(F.col(BROKEN).isNotNull(), F.lit("number of fields differs from the header")),
                        F.when(F.col(f"`{key}`").isNull(), F.lit(f"{key} is missing")), *misfits)
    record = F.create_map(*[x for c in [*header, BROKEN] for x in (F.lit(c), F.col(f"`{c}`"))])
    return raw.select(F.struct(*[v.alias(c) for c, v in values.items()]).alias("note"),
                      F.col("_metadata.file_path").alias("file"), reason.alias("reason"),
                      F.when(reason.isNotNull(), F.map_filter(record, lambda _, v: v.isNotNull())).alias("record"))


def ingest_exports_job(spark: SparkSession, input_folder: str, note_table: str, quarantine_table: str, data_folder: str,
                       types: dict[str, str] | None = None, key: str = "row_id") -> DataFrame:
    """Load all (gzipped) CSV exports of a folder into a typed table and return it.

    Columns bind by header name, whatever their case and order, and a column that a file lacks
    is null.  Timestamps may have fractions of a second or none.  The note table has
    one row for each ``key``; copies of a record are the same note.  A record with a value
    that does not fit, or without a key, goes to the quarantine table (``file, reason, record``) instead.

    Both tables keep what earlier loads brought, so the job can run on every delivery.
    Only notes that the table lacks are added to it, and a file's rejected records replace
    those of its earlier load: loading the same files again changes nothing, and a load that
    failed half-way can simply be repeated.  New tables get their files under ``data_folder``."""
    types = types or NOTE_EXPORT_TYPES
    layouts = files_by_header(spark, input_folder)
    empty = spark.createDataFrame([], f"note struct<{','.join(f'{c}:{t}' for c, t in types.items())}>, {REJECTED}")
    read = reduce(DataFrame.unionByName, [read_layout(spark, h, f, types, key) for h, f in layouts.items()], empty)
    notes = read.where("reason is null").select("note.*")
    rejected = read.where("reason is not null").select("file", "reason", "record")
    grows = spark.catalog.tableExists(checked_table_name(note_table))
    if grows:
        notes = notes.join(spark.table(note_table).select(key), key, "left_anti")
    if spark.catalog.tableExists(checked_table_name(quarantine_table)):
        loaded = spark.createDataFrame([(f,) for files in layouts.values() for f in files], "file string")
        rejected = spark.table(quarantine_table).join(loaded, "file", "left_anti").unionByName(rejected)
    notes = one_per_key(notes, key)
    replace_tables({quarantine_table: rejected} | ({} if grows else {note_table: notes}), data_folder)
    if grows:
        notes.select(*spark.table(note_table).columns).write.insertInto(note_table)
    return spark.table(note_table)
