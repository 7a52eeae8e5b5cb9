"""Tolerant parsing of hand-made record files: amounts held as text and raw CSV lines.

Bad input never fails a job.  Each operator either skips what it cannot read (amount totals) or
splits it off into a reject frame with a reason, so every input line is accounted for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import total_amount, trim_unicode, valid_amount


def with_amount(df: DataFrame, text_col: str, name: str = "value") -> DataFrame:
    """Add the exact decimal value of a text amount, NULL when it is not a valid amount."""
    return df.withColumn(name, valid_amount(text_col))


def tolerant_total(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Total and count of valid amounts per key; keys without a valid amount are absent."""
    valid = df.filter(F.col(value).isNotNull())
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())
    return valid.groupBy(*keys).agg(
        total_amount(value).alias("total"), F.count(F.lit(1)).alias("payments"))


def tolerant_grand_total(df: DataFrame, value: str = "value") -> DataFrame:
    """One row: total of valid amounts (0 when none), their count and the skipped count."""
    return df.agg(
        F.coalesce(total_amount(value), F.lit(0).cast("decimal(38,2)")).alias("total"),
        F.count(value).alias("payments"),
        F.count_if(F.col(value).isNull()).alias("skipped"),
    )


def batch_summary(totals: DataFrame, key: str) -> DataFrame:
    """Render ``Total / Transacciones / lote`` metadata lines for each batch total."""
    text = F.concat(
        F.lit("Total: "), F.col("total").cast("decimal(38,2)").cast("string"),
        F.lit("\nTransacciones: "), F.col("payments").cast("string"),
        F.lit("\nlote: "), F.col(key))
    return totals.withColumn("summary", text)


# -- CSV lines ----------------------------------------------------------------------------------

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def validate_csv_lines(lines: DataFrame, file_col: str, line_no_col: str, text_col: str,
                       fields: Sequence[str], int_field: str) -> tuple[DataFrame, DataFrame]:
    """Split raw CSV lines into typed good rows and rejected lines with a reason.

    Line 1 of each file is its header and is skipped.  A line is trimmed, split on every comma
    (no quoting), and is good when it has exactly ``len(fields)`` fields and ``int_field``,
    trimmed of spaces, is an ASCII integer that fits 32 bits.  Rejects carry ``field_count``
    or ``bad_age``-style ``bad_<field>`` reasons.
    """
    body = lines.filter(F.col(line_no_col) != 1)
    parts = F.split(trim_unicode(text_col), ",", -1)
    int_pos = list(fields).index(int_field)
    raw_int = F.trim(parts[int_pos])
    parsed = body.select(
        file_col, line_no_col, text_col, parts.alias("_parts"),
        F.when(raw_int.rlike(INTEGER_PATTERN), raw_int.try_cast("int")).alias("_int"))
    ok_count = F.size("_parts") == len(fields)
    reason = F.when(~ok_count, F.lit("field_count")).when(F.col("_int").isNull(), F.lit(f"bad_{int_field}"))
    tagged = parsed.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).select(
        file_col, line_no_col,
        *[(F.col("_int") if f == int_field else F.col("_parts")[i]).alias(f) for i, f in enumerate(fields)])
    rejected = tagged.filter(F.col("reason").isNotNull()).select(file_col, line_no_col, text_col, "reason")
    return good, rejected


def read_task_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Trim each line; drop blank lines and ``#`` comments."""
    trimmed = lines.withColumn("task", trim_unicode(text_col))
    return trimmed.filter((F.col("task") != "") & ~F.col("task").startswith("#"))
