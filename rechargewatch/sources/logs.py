"""JSON-lines recharge logs.

A log is a set of text files with one notification object per line, as the
collectors write them hourly.  Lines are read either from files or from a
table ``file_name, line_no, line`` that holds the files' lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargewatch.operators.parse import IS_OBJECT, parse_records
from rechargewatch.schema import EVENT_FIELDS

LOG_LINE_SCHEMA = "file_name string, line_no bigint, line string"


_SQL_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table of log lines ``file_name, line_no, line`` (Parquet)."""
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def read_log_files(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Log files as ``file_name, line_no, line``.

    Files are read by splittable ranges, in parallel within a file, so a task
    doesn't know how many lines stand before its own and ``line_no`` is NULL.
    With ``numbered`` line numbers are exact, but each file is read whole by one
    task; choose that for files of a few hundred megabytes at most.
    """
    if not numbered:
        return _file_lines(spark.read.text(path))
    body = F.regexp_replace(F.col("value"), "\n$", "")
    lines = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.posexplode(F.split(body, "\n")).alias("_pos", "line")
    )
    return lines.select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def _file_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.input_file_name().alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )


def read_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New log files arriving in ``folder`` as a stream of lines (see :func:`read_log_files`).

    Each file is read once, across restarts (the checkpoint remembers it),
    at most ``max_files_per_trigger`` files per micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _file_lines(reader.text(folder))


def read_log_line_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Numbered log lines as a stream: new Parquet files of ``file_name, line_no, line`` in ``folder``."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def scan_json_log(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parse log lines with the declared eight-field schema.

    One row per line that is not empty after cleaning (one leading
    byte-order mark and surrounding white space removed).  A line that is a
    JSON object gives its fields and a NULL ``corrupt_record``; any other
    line gives NULL fields and its stored text in ``corrupt_record``.  No
    inference pass runs over the data, and each line is parsed once.
    """
    parsed = parse_records(lines, (*keep, "line"), text_col="line", with_clean=True)
    ok = F.col(IS_OBJECT)
    fields = [F.when(ok, F.col(name)).alias(name) for name in EVENT_FIELDS]
    return parsed.where(F.col("_clean") != "").select(
        *keep, *fields, F.when(~ok, F.col("line")).alias("corrupt_record")
    )


def object_lines(lines: DataFrame) -> DataFrame:
    """The lines that are one JSON object: the eight fields and the cleaned text as ``_clean``."""
    return parse_records(lines, (), text_col="line", with_clean=True).where(F.col(IS_OBJECT)).drop(IS_OBJECT)


#: Type that Spark gives to whole numbers beyond 64 bits.
_LARGE_INTEGER = r"^decimal\((19|[23][0-9]),0\)$"


def inferred_fields(lines: DataFrame) -> DataFrame:
    """Every top-level field found in the log and its type: ``field, data_type``.

    ``bigint`` where all values are integers, ``double`` where all are numbers,
    ``boolean`` where all are true or false, and ``string`` for text, mixed
    kinds and fields without any value.  Names that differ in case are
    different fields.  Objects and arrays give their own type when they all
    have the same one.  Counted in one aggregation, no line is left out; a field
    that stands twice in a line counts with both values.
    """
    record = F.from_json("_clean", T.MapType(T.StringType(), T.VariantType()))  # keeps repeated fields
    values = object_lines(lines).select(F.explode(record).alias("key", "value"))
    kind = F.coalesce(F.lower(F.schema_of_variant("value")), F.lit("void"))
    kind = F.when(kind.rlike(_LARGE_INTEGER), "bigint").otherwise(kind)
    kind = F.when(kind.startswith("decimal") | (kind == "float"), "double").otherwise(F.when(kind != "void", kind))
    found = values.select(F.col("key").alias("field"), kind.alias("kind")).groupBy("field")
    counted = found.agg(F.min("kind").alias("least"), F.max("kind").alias("most"))
    data_type = (
        F.when(F.col("least") == F.col("most"), F.col("least"))
        .when((F.col("least") == "bigint") & (F.col("most") == "double"), "double")
        .otherwise("string")
    )
    return counted.select("field", data_type.alias("data_type"))


def register_log(lines: DataFrame, view: str) -> DataFrame:
    """Expose the log to SQL as ``view``, with the schema found in its data.

    The eight notification fields always exist, as text exactly as written;
    other fields follow with their inferred type.  SQL ignores the case of
    names, so of fields that differ in nothing else the first one is kept.
    """
    taken = {name.lower() for name in EVENT_FIELDS}
    others = []
    for row in inferred_fields(lines).orderBy("field").collect():  # one row for each field
        if row["field"].lower() not in taken:
            taken.add(row["field"].lower())
            others.append(T.StructField(row["field"], _SQL_TYPES.get(row["data_type"], T.StringType())))
    frame = object_lines(lines)
    if others:
        frame = frame.withColumn("_other", F.from_json("_clean", T.StructType(others)))
        frame = frame.select(*EVENT_FIELDS, "_other.*")
    else:
        frame = frame.select(*EVENT_FIELDS)
    frame.createOrReplaceTempView(view)
    return frame
