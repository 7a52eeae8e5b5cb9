"""Readers for raw files as they arrive: staged JSON arrays, text and CSV uploads, tracker exports.

Each reader turns files into a table that the jobs in ``quarry.plans`` already handle: staged
price records, numbered lines of uploaded files, or the issue export's ten columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def read_staged_json(spark: SparkSession, path: str, schema: str | StructType, keys: str | None = None) -> DataFrame:
    """Records of staged files that each hold one JSON array of objects, or one on each line.

    Every file is read whole and its array parsed with the declared record schema, so absent
    keys are NULL and extra keys are ignored.  ``file`` names the source file and ``seq`` is the
    record's 0-based position in its file, so order within a file is kept; folder names such as
    ``fetch_id=7`` give further columns.  A file is one API answer and small; files are spread over tasks.

    Very many answers are better staged in few files.  With ``keys``, such as ``"fetch_id long"``, each
    line of a file is an object with these keys and its array as ``records``; ``seq`` counts within it.
    """
    record = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if keys:
        files = spark.read.schema(StructType.fromDDL(keys).add("records", ArrayType(record))).json(path)
    else:
        files = spark.read.text(path, wholetext=True).withColumn("records", F.from_json("value", ArrayType(record))).drop("value")
    files = files.withColumn("file", F.input_file_name())
    columns = [c for c in files.columns if c != "records"]
    parsed = files.select(*columns, F.posexplode("records").alias("seq", "r"))
    return parsed.select(*columns, F.col("seq").cast("int"), "r.*")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their file and 1-based line number (``\\n`` separated).

    Files are read whole so line numbers follow file order; a trailing line break does not make
    an extra empty line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), F.col("value"))
    body = F.regexp_replace("value", r"\n$", "")
    return files.select("file", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")).select(
        "file", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


# Columns of the issue-tracker export and the names the issue jobs use for them.
ISSUE_EXPORT_COLUMNS = {
    "key": "issue_key",
    "created": "created",
    "resolutiondate": "resolutiondate",
    "priority.name": "priority_name",
    "status.name": "status_name",
    "statusCategory.name": "status_category_name",
    "resolution.name": "resolution_name",
    "issuetype.name": "issuetype_name",
    "project.key": "project_key",
    "project.name": "project_name",
}


def read_issue_export(spark: SparkSession, path: str,
                      columns: Mapping[str, str] = ISSUE_EXPORT_COLUMNS) -> DataFrame:
    """The ten used columns of a tracker CSV export, all as text, renamed for the issue jobs.

    Quoted fields may hold commas, quotes and line breaks.  Column names contain dots, so they
    are selected with back-quotes.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).csv(path))
    return raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in columns.items()])


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column], order: Sequence[str] | None = None) -> DataFrame:
    """Add columns the input omits with their default value; present columns, NULLs included,
    are kept as they are."""
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, value)
    return out.select(*order) if order else out
