"""Payment totals over amounts held as text, uploaded people CSV files and task list files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import same_letters, without_accents
from quarry.operators.records import (
    batch_summary,
    read_task_lines,
    tolerant_grand_total,
    tolerant_total,
    validate_csv_lines,
    with_amount,
)
from quarry.session import work_root
from quarry.sources.store import TableStore
from quarry.sources.tables import read_table


def _payments(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return with_amount(read_table(spark, data_dir, "payments", ["amount", *cols]), "amount")


_VALID_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\\.[0-9]+)?')
                 THEN CAST(trim(amount, ' ') AS DECIMAL(38,10)) END AS value
  FROM payments)
"""


def payments_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and count of valid amounts per city (exact text)."""
    return tolerant_total(_payments(spark, data_dir, "city"), ["city"])


PAYMENTS_CITY_TOTALS_SQL = _VALID_SQL + """
SELECT city, CAST(SUM(value) AS DECIMAL(38,2)) AS total, COUNT(*) AS payments
FROM p WHERE value IS NOT NULL AND city IS NOT NULL GROUP BY city
"""


def payments_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and count of valid amounts per user name (exact text)."""
    return tolerant_total(_payments(spark, data_dir, "user_name"), ["user_name"])


PAYMENTS_USER_TOTALS_SQL = _VALID_SQL + """
SELECT user_name, CAST(SUM(value) AS DECIMAL(38,2)) AS total, COUNT(*) AS payments
FROM p WHERE value IS NOT NULL AND user_name IS NOT NULL GROUP BY user_name
"""


def payments_valid_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total and count of valid amounts (0 when none) and the skipped count."""
    return tolerant_grand_total(_payments(spark, data_dir))


PAYMENTS_VALID_TOTAL_SQL = _VALID_SQL + """
SELECT CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,2)) AS total, COUNT(value) AS payments,
       COUNT(*) FILTER (WHERE value IS NULL) AS skipped
FROM p
"""


def payments_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest batch: total and count of valid amounts with a rendered summary text."""
    totals = tolerant_total(_payments(spark, data_dir, "batch"), ["batch"])
    return batch_summary(totals, "batch").select("batch", "total", "payments", "summary")


PAYMENTS_BATCH_SUMMARY_SQL = _VALID_SQL + """
SELECT batch, CAST(SUM(value) AS DECIMAL(38,2)) AS total, COUNT(*) AS payments,
       'Total: ' || CAST(CAST(SUM(value) AS DECIMAL(38,2)) AS VARCHAR) || chr(10) || 'Transacciones: '
         || CAST(COUNT(*) AS VARCHAR) || chr(10) || 'lote: ' || batch AS summary
FROM p WHERE value IS NOT NULL GROUP BY batch
"""


PEOPLE_FIELDS = ("name", "age", "city")


def people_lines_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "people_lines", ["file_id", "line_no", "line"])
    return validate_csv_lines(lines, "file_id", "line_no", "line", PEOPLE_FIELDS, "age")


def people_csv_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate uploaded people CSV lines; write good rows and rejected lines as one version.

    Both tables land in the same committed version of the job's table store, so a reader never
    sees good rows without their rejects.  Each run validates the whole input anew, so files
    added since the last run appear.
    """
    store = TableStore(spark, out_dir or work_root(spark, "people_csv_validate", data_dir))
    good, rejected = people_lines_split(spark, data_dir)
    store.commit({"people": good, "people_rejects": rejected})
    return store.read("people")


def people_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected people CSV lines with their raw text and reason."""
    return people_lines_split(spark, data_dir)[1]


_PEOPLE_SQL = """
WITH body AS (
  SELECT file_id, line_no, line,
         string_split(regexp_replace(line, '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0]+|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0]+$', '', 'g'), ',') AS parts
  FROM people_lines WHERE line_no <> 1),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(parts[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(parts[2]) AS INTEGER) END AS age
  FROM body)
"""

PEOPLE_CSV_VALIDATE_SQL = _PEOPLE_SQL + """
SELECT file_id, line_no, parts[1] AS name, age, parts[3] AS city
FROM typed WHERE len(parts) = 3 AND age IS NOT NULL
"""

PEOPLE_CSV_REJECTS_SQL = _PEOPLE_SQL + """
SELECT file_id, line_no, line, CASE WHEN len(parts) <> 3 THEN 'field_count' ELSE 'bad_age' END AS reason
FROM typed WHERE len(parts) <> 3 OR age IS NULL
"""


def task_list_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task list lines trimmed, without blanks and comments."""
    lines = read_table(spark, data_dir, "task_lines", ["file_id", "line_no", "line"])
    return read_task_lines(lines).select("file_id", "line_no", "task")


TASK_LIST_READ_SQL = """
WITH t AS (
  SELECT file_id, line_no,
         regexp_replace(line, '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g') AS task
  FROM task_lines)
SELECT file_id, line_no, task FROM t WHERE task <> '' AND NOT starts_with(task, '#')
"""


def payments_payer_search(spark: SparkSession, data_dir: str, cities: Sequence[str] = ("Rio Frio", "Villa Cespedes", "Montecal"),
                          whole: str = "ÑECO.Durango", prefix: str = "Saúl") -> DataFrame:
    """Payments in cities typed without accents, by payers of this name or whose name begins so, in any case."""
    payments = read_table(spark, data_dir, "payments", ["txn_id", "user_name", "city"])
    in_city = without_accents("city").isin(*[without_accents(F.lit(c)) for c in cities])
    name = F.col("user_name")
    matched = F.when(name.rlike(same_letters(whole)), "whole").when(name.rlike(same_letters(prefix, whole=False)), "prefix")
    return payments.where(in_city).withColumn("matched", matched).where("matched is not null")


PAYMENTS_PAYER_SEARCH_SQL = """
WITH p AS (SELECT *, lower(nfc_normalize(user_name)) AS name FROM payments
           WHERE strip_accents(city) IN ('Rio Frio', 'Villa Cespedes', 'Montecal'))
SELECT txn_id, user_name, city, CASE WHEN name = lower('ÑECO.Durango') THEN 'whole' ELSE 'prefix' END AS matched
FROM p WHERE name = lower('ÑECO.Durango') OR starts_with(name, lower('Saúl'))
"""
