import json
import os

from pyspark.sql import functions as F

from quarry.operators.records import read_task_lines, validate_csv_lines
from quarry.sources.files import apply_defaults, read_issue_export, read_lines, read_staged_json


def test_staged_json_keeps_order_and_nulls(spark, scratch_dir):
    # Made-up staged price files: absent keys, extra keys and an explicit null.
    files = {
        "fetch-1.json": [{"id": "bitcoin", "name": "Bitcoin", "current_price": 1.5, "extra": 1},
                         {"name": "no id"}, {"id": "", "current_price": 0}],
        "fetch-2.json": [{"id": "eth", "current_price": None}],
    }
    for name, rows in files.items():
        with open(os.path.join(scratch_dir, name), "w") as fh:
            json.dump(rows, fh)
    df = read_staged_json(spark, scratch_dir, "id string, name string, current_price double")
    got = sorted((os.path.basename(r["file"]), r["seq"], r["id"], r["name"], r["current_price"]) for r in df.collect())
    assert got == [("fetch-1.json", 0, "bitcoin", "Bitcoin", 1.5), ("fetch-1.json", 1, None, "no id", None),
                   ("fetch-1.json", 2, "", None, 0.0), ("fetch-2.json", 0, "eth", None, None)]


def test_many_staged_arrays_share_a_file(spark, scratch_dir):
    # Made-up staged prices: absent and extra keys, an empty array and no key.
    lines = ['{"fetch_id": 7, "records": [{"id": "a", "price": 1.5, "extra": 1}, {"price": 2}]}',
             '{"fetch_id": 8, "records": []}', '{"records": [{"id": ""}]}']
    with open(os.path.join(scratch_dir, "part.json"), "w") as fh:
        fh.write("\n".join(lines))
    df = read_staged_json(spark, scratch_dir, "id string, price double", keys="fetch_id long")
    assert {(os.path.basename(r.file), r.fetch_id, r.seq, r.id, r.price) for r in df.collect()} == {
        ("part.json", 7, 0, "a", 1.5), ("part.json", 7, 1, None, 2.0), ("part.json", None, 0, "", None)}


def test_csv_upload_round_trip(spark, scratch_dir):
    # Made-up upload with a byte-order mark, a blank line, bad ages and a trailing carriage return.
    text = "﻿name,age,city\nAna,34,Cali\r\n\nLuis,treinta,Pasto\nEva, 41 ,Neiva\nBad,1,2,3\n"
    with open(os.path.join(scratch_dir, "people.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    lines = read_lines(spark, scratch_dir)
    assert lines.count() == 6
    good, rejected = validate_csv_lines(lines, "file", "line_no", "line", ("name", "age", "city"), "age")
    assert sorted((r["line_no"], r["name"], r["age"], r["city"]) for r in good.collect()) == [
        (2, "Ana", 34, "Cali"), (5, "Eva", 41, "Neiva")]
    assert sorted((r["line_no"], r["reason"]) for r in rejected.collect()) == [
        (3, "field_count"), (4, "bad_age"), (6, "field_count")]


def test_task_file(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "tasks.txt"), "w") as fh:
        fh.write("# comment\n  first task  \n\n\t\nsecond\tone\n")
    tasks = read_task_lines(read_lines(spark, scratch_dir))
    assert [r["task"] for r in tasks.orderBy("line_no").collect()] == ["first task", "second\tone"]


def test_issue_export_csv(spark, scratch_dir):
    # Made-up export: a summary with a comma, a quote and a line break.
    header = ["key", "summary", "created", "resolutiondate", "priority.name", "status.name", "statusCategory.name",
              "resolution.name", "issuetype.name", "project.key", "project.name"]
    row = ["AB-1", '"Crash, on ""save""\nagain"', "2025-01-01T00:00:00.000+0000", "", "Major", "Done", "Done",
           "Fixed", "Bug", "AB", "Ñandú Core"]
    with open(os.path.join(scratch_dir, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n" + ",".join(row) + "\n")
    df = read_issue_export(spark, scratch_dir)
    assert df.columns[0] == "issue_key" and "summary" not in df.columns
    r = df.collect()
    assert len(r) == 1 and r[0]["project_name"] == "Ñandú Core" and r[0]["priority_name"] == "Major"


def test_defaults_fill_only_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "id int, stock int")
    out = apply_defaults(df, {"stock": F.lit(0), "registered": F.lit("2026-01-01").cast("date")})
    row = out.collect()[0]
    assert row["stock"] is None and str(row["registered"]) == "2026-01-01"
