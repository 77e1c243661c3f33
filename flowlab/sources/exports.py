"""Load CSV exports by their header lines, so that column order and missing columns don't matter."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.workspace import on_file_system

_MALFORMED = "_malformed_line"


def header_of(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in the first line of a CSV file, compressed or not; empty for an empty file."""
    java, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, place = on_file_system(spark, file)
    codec = java.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(place)
    stream = fs.open(place)
    try:
        text = codec.createInputStream(stream) if codec else stream
        line = java.java.io.BufferedReader(java.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").removeprefix("﻿")]), ()))


def read_by_header(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, multi_line: bool = True,
                   keep_malformed: bool = False, escape: str = '"') -> DataFrame:
    """Rows of CSV files whose columns are matched with ``schema`` by name, ignoring case.

    A column that a file lacks is null; other columns are left out. Empty fields
    are null and other text stays as it is. Files with the same header are read
    together. A line with too many or too few fields, or one that doesn't fit a
    column's type, fails the job. With ``keep_malformed`` it becomes a row that
    has only ``file`` and ``line``; both are null in all other rows. Spark can't
    query these two alone before the rows are stored, as ``load_exports`` does.

    ``escape`` stands before a quote inside a quoted field. With ``multi_line``, quoted fields may hold line breaks, and one task reads a
    whole file: export large deliveries as many files.
    """
    files = spark.read.text(paths if isinstance(paths, str) else list(paths)).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda f: header_of(spark, f), files))
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file, header in zip(files, headers):
        if header:
            layouts[header].append(file)
    extra = [T.StructField("file", T.StringType()), T.StructField("line", T.StringType())] if keep_malformed else []
    empty = spark.createDataFrame([], T.StructType([*schema.fields, *extra]))
    wanted = {f.name.lower(): f for f in schema.fields}

    def read(header: tuple[str, ...], own: list[str]) -> DataFrame:
        names = [name.strip().lower() for name in header]
        if len(set(names) & set(wanted)) < sum(name in wanted for name in names):
            raise ValueError(f"a column stands twice in the header of {own[0]}")
        fields = [T.StructField(f"c{k}", wanted[n].dataType if n in wanted else T.StringType()) for k, n in enumerate(names)]
        if keep_malformed:
            fields.append(T.StructField(_MALFORMED, T.StringType()))
        rows = (spark.read.schema(T.StructType(fields)).option("header", True).option("multiLine", multi_line)
                .option("escape", escape).option("columnPruning", False).option("columnNameOfCorruptRecord", _MALFORMED)
                .option("mode", "PERMISSIVE" if keep_malformed else "FAILFAST").csv(own))
        fine = F.col(_MALFORMED).isNull() if keep_malformed else F.lit(True)
        places = {n: F.col(f"c{k}") for k, n in enumerate(names)}
        columns = [F.when(fine, places.get(n, F.lit(None))).cast(f.dataType).alias(f.name) for n, f in wanted.items()]
        if keep_malformed:
            columns += [F.when(~fine, F.col("_metadata.file_path")).alias("file"), F.col(_MALFORMED).alias("line")]
        return rows.select(columns)

    return reduce(DataFrame.unionByName, [read(header, own) for header, own in layouts.items()], empty)


def load_exports(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, folder: str) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): load CSV exports into ``folder``, malformed lines set aside whole with their file names.

    The files are parsed once. Both results are parts of the table written there.
    """
    rows = read_by_header(spark, paths, schema, keep_malformed=True)
    rows.withColumn("malformed", F.col("line").isNotNull()).write.partitionBy("malformed").parquet(folder)
    stored = spark.read.schema(rows.schema.add("malformed", "boolean")).parquet(folder)
    return stored.where("not malformed").select(*schema.names), stored.where("malformed").select("file", "line")
