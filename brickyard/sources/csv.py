"""Headed CSV exports: a strict reader and an overwriting writer.

The reader never infers a type and never trims, recases or blanks a value. A
field that does not parse under its declared type fails the scan rather than
turning into a silent null.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Formats shared by the writer and the reader, so a written export reads back
# to equal values: ISO dates and microsecond timestamps with an offset.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Spark reads both an empty field and a quoted empty string as the null value
# unless the two are told apart: a quoted empty string is read as this
# sentinel and turned back into "" after parsing.
_EMPTY_SENTINEL = "\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
}


def _restore_empty_strings(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_SENTINEL, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields] + [c for c in df.columns if c not in schema.fieldNames()])


def _decimals_as_text(schema: T.StructType) -> T.StructType:
    """The schema to parse with: the CSV reader would round a decimal with too many digits, so it reads text."""
    return T.StructType([T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.DecimalType) else f
                         for f in schema.fields])


def _exact(value: F.Column, kind: T.DecimalType) -> F.Column:
    """``value`` as a decimal; null unless it is one that ``kind`` holds without rounding."""
    widest = T.DecimalType(38, 38 - kind.precision + kind.scale)
    narrow = value.try_cast(kind)
    return F.when(value.try_cast(widest) == narrow, narrow)


def csv_scan(spark: SparkSession, path: str | list[str], schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read headed CSV with a declared schema; an empty field is null, a quoted ``""`` is empty text.

    With ``multi_line``, quoted fields may hold line breaks. Each file is then
    read by one task, so a large export should come as many files.

    ``FAILFAST`` makes any unparseable value raise when the scan runs, and so
    does a decimal with more digits than its column holds.
    ``enforceSchema=false`` checks the header against the declared names.
    """
    raw = (spark.read.options(**_COMMON)
           .option("mode", "FAILFAST")
           .option("enforceSchema", "false")
           .option("multiLine", str(multi_line).lower())
           .option("emptyValue", _EMPTY_SENTINEL)
           .schema(_decimals_as_text(schema))
           .csv(path))

    def checked(f: T.StructField) -> F.Column:
        problem = F.concat(F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), F.col(f.name))
        return F.when(F.col(f.name).isNotNull(),
                      F.coalesce(_exact(F.col(f.name), f.dataType), F.raise_error(problem).cast(f.dataType)))

    return _restore_empty_strings(raw, schema).select(*[
        checked(f).alias(f.name) if isinstance(f.dataType, T.DecimalType) else f.name for f in schema.fields])


def csv_scan_tolerant(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read headed CSV files line by line, marking bad lines instead of failing.

    Used by loaders that reject a whole file when any of its lines is bad: the
    bad lines are found in one distributed pass instead of one job per file.
    Besides the declared columns, each line has ``_file`` (its path),
    ``_is_header`` (it names the declared columns in order) and ``_is_bad``
    (any other line with a value that does not parse, also another header).
    The schema needs a column that is not text, or headers cannot be told apart.
    """
    typed = _decimals_as_text(schema)
    raw = (spark.read.options(**(_COMMON | {"header": "false"}))
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_unparsed")
           .option("emptyValue", _EMPTY_SENTINEL)
           .schema(T.StructType(typed.fields + [T.StructField("_unparsed", T.StringType())]))
           .csv([re.sub(r"([{}\[\]*?\\])", r"\\\1", path) for path in paths]))  # names are no patterns
    # File names come percent-encoded, in which a plus sign stands for itself.
    file = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    decimals = [f for f in schema.fields if isinstance(f.dataType, T.DecimalType)]
    rounded = [F.col(f.name).isNotNull() & _exact(F.col(f.name), f.dataType).isNull() for f in decimals]
    header = F.coalesce(F.replace("_unparsed", F.lit('"'), F.lit("")) == ",".join(schema.names), F.lit(False))
    bad = reduce(lambda a, b: a | b, rounded, F.col("_unparsed").isNotNull())
    marked = _restore_empty_strings(raw, schema).withColumns(
        {"_file": file, "_is_header": header, "_is_bad": bad & ~header})
    return marked.withColumns({f.name: _exact(F.col(f.name), f.dataType) for f in decimals}).drop("_unparsed")


# A file with line breaks inside fields is read by one task, so large tables are cut into files of so many rows.
ROWS_PER_FILE = 500_000


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write headed CSV with no index column, replacing earlier output at ``path``.

    Fields holding commas or quotes are quoted; nulls are empty fields. Small
    reports may ask for ``single_file``; large tables keep their partitioning,
    and no file of theirs has more than ``ROWS_PER_FILE`` rows.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .options(**_COMMON)
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
        .csv(path))
