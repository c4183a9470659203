"""CSV readers: a wide feature-by-sample matrix and a keyed metadata table.

Wide matrix: one header line (an index label, then one sample id per field)
and one line per feature. The file is read as text so that its width never
enters the query plan: each line is split into fields by Python's C ``csv``
parser, which handles quoting. Its non-empty fields travel in stretches, a row
each, which meet the same stretch of the header; only then is there a row per
cell. Any number of samples is handled, and a folder of part files works as
well as one file.

Keyed metadata: the header is parsed on the Spark driver (it is one line),
names are made unique the way pandas does it, and columns are typed from one
aggregation over their contents.
"""

from __future__ import annotations

import sys

import csv
import io
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.numeric import CSV_MISSING_TOKENS, INTEGER_PATTERN, null_tokens, \
    parse_decimal

STRETCH = 128  # fields of a line that travel in one row

# Functions here run in Python workers; ship them by value so that
# workers need only Arrow and PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_csv_line(line: str) -> list[str]:
    """Fields of one CSV line, quotes removed and doubled quotes undone."""
    return next(csv.reader(io.StringIO(line)), [])


def _stretches(empty: bool) -> Callable:
    """Splits lines into rows ``first, stretch, pos, text``: the fields after each line's first.

    A row holds the fields of one stretch of a line; ``pos`` counts from the stretch's begin.
    Empty fields are left out unless ``empty``.
    """
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pos, text, ends = [], [], [], [0]
            for k, line in enumerate(batch.column("value").to_pylist(), 1):
                fields = split_csv_line(line) if '"' in line else line.split(",")
                for begin in range(1, len(fields), STRETCH):
                    part = fields[begin:begin + STRETCH]
                    at = [i for i, t in enumerate(part) if empty or t]
                    if at:
                        rows.append((fields[0], begin // STRETCH))
                        pos += at
                        text += [part[i] for i in at]
                        ends.append(len(pos))
                if rows and (len(pos) > 200_000 or k == batch.num_rows):
                    first, stretch = zip(*rows)
                    yield pa.RecordBatch.from_pydict({
                        "first": pa.array(first, pa.string()), "stretch": pa.array(stretch, pa.int32()),
                        "pos": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pos, pa.int32())),
                        "text": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(text, pa.string()))})
                    rows, pos, text, ends = [], [], [], [0]
    return split


def scan_matrix_csv(spark: SparkSession, path: str, index_label: str = "",
                    feature: str = "feature", sample: str = "sample_id") -> DataFrame:
    """``(feature, sample_id, value)``, one row per non-empty cell of the file(s).

    The header is the line whose first field equals ``index_label``.
    """
    lines = spark.read.text(path).where(F.length("value") > 0)
    schema = "first string, stretch int, pos array<int>, text array<string>"
    # only lines that may be the header are split to find it
    may_be = F.col("value").startswith(index_label + ",") | F.col("value").startswith('"')
    header = lines.where(may_be).mapInArrow(_stretches(True), schema) \
        .where(F.col("first") == index_label).select("stretch", F.col("text").alias("names"))
    body = lines.mapInArrow(_stretches(False), schema).where(F.col("first") != index_label)
    names = F.transform("pos", lambda at: F.get("names", at))
    return body.join(header, "stretch") \
        .select(F.col("first").alias(feature), F.inline(F.arrays_zip(names.alias("name"), F.col("text")))
                .alias(sample, "text")) \
        .where(F.col(sample).isNotNull()) \
        .select(feature, sample, F.col("text").cast("double").alias("value"))


def unique_names(names: list[str]) -> list[str]:
    """pandas-style header names: repeats get .1, .2 ...; a blank at k is ``Unnamed: k``."""
    out, seen = [], {}
    for k, n in enumerate(names):
        n = f"Unnamed: {k}" if n == "" else n
        if n in seen:
            i = seen[n]
            while f"{n}.{i}" in seen:
                i += 1
            seen[n] = i + 1
            n = f"{n}.{i}"
        seen.setdefault(n, 1)
        out.append(n)
    return out


def read_keyed_csv(spark: SparkSession, path: str, tokens: list[str] | None = None
                   ) -> tuple[DataFrame, list[str]]:
    """The CSV as text columns with pandas-style names and missing tokens as NULL."""
    tokens = CSV_MISSING_TOKENS if tokens is None else tokens
    first = spark.read.text(path).first()
    names = unique_names(split_csv_line(first["value"])) if first else []
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    raw = spark.read.schema(schema).option("header", True).option("enforceSchema", True) \
        .option("nullValue", "").option("emptyValue", "").option("escape", '"').csv(path)
    typed = raw.select(*[null_tokens(F.col(f"_c{i}"), tokens).alias(n)
                         for i, n in enumerate(names)])
    return typed, names


def infer_types(df: DataFrame, names: list[str]) -> dict[str, str]:
    """``bigint`` when all values are integers, ``double`` when all are decimal
    numbers (or there are none), ``string`` otherwise."""
    aggs = []
    for i, n in enumerate(names):
        c = F.col(f"`{n}`")
        aggs += [F.count(c).alias(f"n{i}"),
                 F.count(parse_decimal(c)).alias(f"d{i}"),
                 F.count_if(F.trim(c).rlike(INTEGER_PATTERN)).alias(f"i{i}")]
    r = df.agg(*aggs).first()
    types = {}
    for i, n in enumerate(names):
        nn, d, it = r[f"n{i}"], r[f"d{i}"], r[f"i{i}"]
        types[n] = "bigint" if nn > 0 and it == nn else "double" if d == nn else "string"
    return types


def scan_keyed_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The typed table and its ``(position, name, type, non_null)`` column summary."""
    df, names = read_keyed_csv(spark, path)
    types = infer_types(df, names)
    cols = []
    for n in names:
        c = F.col(f"`{n}`")
        if types[n] == "bigint":
            cols.append(F.trim(c).try_cast("bigint").alias(n))
        elif types[n] == "double":
            cols.append(parse_decimal(c).alias(n))
        else:
            cols.append(c)
    typed = df.select(*cols)
    counts = typed.agg(*[F.count(F.col(f"`{n}`")).alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(n).alias("name"),
                              F.lit(types[n]).alias("type"), F.col(f"c{i}").alias("non_null"))
                     for i, n in enumerate(names)])
    return typed, counts.select(F.inline(rows))
