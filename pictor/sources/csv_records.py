"""Numbered records of large CSV files whose quoted fields may hold line breaks.

A CSV record can span several lines, so a file cannot be cut into records at every line break, and
reading it in one task does not scale.  Here the lines are read in splits.  A line starts a record when
an even number of quotes comes before it in the file.  Each split counts its own quotes and,
for both cases of how it may begin, its record starts.  A small table of these counts then tells every
split how it really begins and how many records come before it.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pictor.session import materialize


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Rows (line, record): the text of each record and its 0-based place, the header being -1.

    Quotes within quoted fields are doubled.  Empty lines between records don't count.  The result does not
    depend on how the file is split.  A record is put together in one task.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), F.col("value"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"))
    # Stored, as line numbers within a split must stay the same in both uses.
    lines = materialize(lines, "csv_lines")
    in_split = Window.partitionBy("file", "start").orderBy("at")
    before = F.coalesce(F.sum("quotes").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    filled = ~F.col("value").rlike(r"^\r?$")
    placed = lines.withColumn("odd", before % 2 == 1).withColumn("filled", filled)
    splits = placed.groupBy("file", "start").agg(
        F.sum("quotes").alias("quotes"), F.count_if(~F.col("odd") & F.col("filled")).alias("even_starts"),
        F.count_if(F.col("odd") & F.col("filled")).alias("odd_starts"))
    # One row per split of the file.
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    begun = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).withColumn(
        "records", F.coalesce(F.sum(F.when(F.col("inside"), F.col("odd_starts")).otherwise(F.col("even_starts"))).over(
            earlier), F.lit(0)))
    numbered = placed.join(begun.select("file", "start", "inside", "records"), ["file", "start"]).withColumn(
        "begins", (F.col("odd") == F.col("inside")) & F.col("filled")).withColumn(
        "line", F.col("records") + F.count_if("begins").over(in_split) - 2)
    within = F.col("begins") | (F.col("odd") != F.col("inside"))
    return numbered.where(within).groupBy("line").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("file", "start", "at", "value"))),
                                 lambda part: part["value"]), "\n").alias("record"))


def read_csv(spark: SparkSession, path: str, required: tuple[str, ...] = ()) -> DataFrame:
    """The file's records with their ``line`` and one text column for each name in the header.

    Texts stay as they are, white space and line breaks included; empty ones become null.  A file
    without a ``required`` column is an error.
    """
    records = materialize(read_records(spark, path), "csv_records")
    header = records.where("line = -1").first()
    text = header["record"].removeprefix("﻿") if header else ""
    names = next(csv.reader([text.removesuffix("\r")]), [])
    missing = [name for name in required if name not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}; it has {names}")

    def field(i: int) -> Column:
        return F.nullif(F.col(f"fields._{i}"), F.lit("")).alias(names[i])

    # Where the header ends with a carriage return, so does every record.
    record = F.regexp_replace("record", r"\r$", "") if text.endswith("\r") else F.col("record")
    fields = F.from_csv(record, ", ".join(f"_{i} string" for i in range(len(names))), {
        "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxColumns": str(len(names) + 1)})
    return records.where("line >= 0").select("line", fields.alias("fields")).select(
        "line", *(field(i) for i in range(len(names))))


def import_manifests(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Both manifests' records: manifest ('train' or 'test'), line, class_name, image_path and target.

    ``image_path`` is required in both files and ``target`` in the labelled one.
    """
    train = read_csv(spark, train_path, ("image_path", "target"))
    class_name = F.col("class_name") if "class_name" in train.columns else F.lit(None).cast("string")
    nothing = F.lit(None).cast("string")
    return train.select(F.lit("train").alias("manifest"), "line", class_name.alias("class_name"), "image_path",
                        F.col("target").cast("int").alias("target")).unionByName(
        read_csv(spark, test_path, ("image_path",)).select(
            F.lit("test").alias("manifest"), "line", nothing.alias("class_name"), "image_path",
            nothing.cast("int").alias("target")))
