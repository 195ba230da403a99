"""CSV reading and writing that keeps text exactly.

Names hold quotes, commas, backslashes and leading or trailing spaces. Spark's
CSV defaults would corrupt them (backslash escaping, trimming on write), so
every call here sets the dialect explicitly: RFC 4180 quoting with doubled
quotes, no trimming, NULL as an unquoted empty field and an empty string as
a quoted one, zone-less timestamps with microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from kassa.functions.parsing import MISSING_TOKENS, parse_bigint, parse_double, parse_timestamp_ntz
from kassa.sources.tables import EXTRACT_OPTIONS, stored

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# What the reader returns for a quoted empty field, so it stays apart from NULL
# (an unquoted empty field); read_csv turns it back into the empty string.
EMPTY_MARK = "\u0001empty\u0001"

WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    max_rows_per_file: int | None = None,
    mode: str = "overwrite",
    compression: str = "none",
) -> None:
    """Writes df as CSV part files under path.

    A compressed file is read by one task, so large tables then need max_rows_per_file too.
    """
    w = df.write.mode(mode).options(**WRITE_OPTIONS).option("header", str(header).lower()).option("compression", compression)
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", int(max_rows_per_file))
    w.csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Reads CSV bound by position to the given schema; a malformed value fails the read.

    multi_line allows quoted line breaks but makes each file one split, so it
    suits dimension files, not large fact files.
    """
    from pyspark.sql import functions as F

    raw = (
        spark.read.options(**READ_OPTIONS)
        .option("header", str(header).lower())
        .option("multiLine", str(multi_line).lower())
        .schema(schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType == T.StringType():
            c = F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def scan_csv_extract(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    multi_line: bool = False,
    missing: tuple[str, ...] = MISSING_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Reads an extract as text, turns missing-value tokens into NULL and casts to the schema.

    Returns the typed rows and a one-row frame with, per typed column, the
    number of values that are present but do not cast (bad_<column>); a
    loader checks that frame before it stores anything. The files are parsed once, into the shared work folder.
    """
    from pyspark.sql import functions as F

    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = read_csv(spark, path, text_schema, header=header, multi_line=multi_line)
    if missing:
        raw = raw.select(*[F.when(~F.col(c).isin(*missing), F.col(c)).alias(c) for c in raw.columns])

    def typed_value(f: T.StructField) -> Column:
        """The value, or NULL for text such as `1.5d`, `inf` or a time with a zone, which a plain cast accepts."""
        text = F.col(f.name)
        if f.dataType == T.StringType():
            return text
        if f.dataType == T.DoubleType():
            return parse_double(text)
        if f.dataType == T.TimestampNTZType():
            return parse_timestamp_ntz(text, microseconds=True)
        return parse_bigint(text).try_cast(f.dataType)

    checked = [f for f in schema.fields if f.dataType != T.StringType()]
    staged = stored(
        raw.select(
            *[typed_value(f).alias(f.name) for f in schema.fields],
            *[(F.col(f.name).isNotNull() & typed_value(f).isNull()).alias(f"bad_{f.name}") for f in checked],
        ),
        "csv-extract",
        **EXTRACT_OPTIONS,
    )
    bad = staged.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(f"bad_{f.name}").alias(f"bad_{f.name}") for f in checked])
    return staged.select(*schema.names), bad.drop("n_rows")
