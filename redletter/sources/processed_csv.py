"""CSV readers and writers for the processed zone.

Files are UTF-8 with a header. A field is quoted only if it contains a comma, a quote or a line
break. Embedded quotes are doubled, backslashes are literal, empty strings are written as empty
fields and booleans as ``True`` and ``False``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_count,
    substr,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from redletter.functions.csv_text import split_records
from redletter.sources import files
from redletter.sources.scratch import materialise
from redletter.sources.tables import require_columns

# Quoted line breaks make a file unsplittable, so parallel reading relies on files of bounded size.
RECORDS_PER_FILE = 500_000
MAX_FILE_BYTES = 128 << 20

# Without charToEscapeQuoteEscaping, the reader drops NUL characters in quoted fields.
_DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_DIALECT = {"header": True, "encoding": "UTF-8", "lineSep": "\n", **_DOUBLED_QUOTES}
_VERBATIM = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, max_file_bytes: int = MAX_FILE_BYTES) -> None:
    """Overwrite the CSV files at ``path`` with ``rows``.

    Each file's records total at most ``max_file_bytes``, unless a single record exceeds it. Spark
    can only limit files by record count, so if any file is too large, the rows are bucketed by
    size and rewritten with a suitable record limit for each bucket.
    """
    bool_strings = {
        field.name: when(col(field.name), "True").when(~col(field.name), "False")
        for field in rows.schema
        if isinstance(field.dataType, BooleanType)
    }
    rows = rows.withColumns(bool_strings)
    _write(rows, path, "overwrite", RECORDS_PER_FILE)
    if (
        _part_files(rows.sparkSession, path)
        .filter(col("length") > max_file_bytes)
        .isEmpty()
    ):
        return

    text = concat_ws("", *rows.columns)
    max_row_bytes = (
        octet_length(text) + regexp_count(text, lit('"')) + 3 * len(rows.columns)
    )
    bucketed = materialise(
        rows.withColumn("_bits", ceil(log2(max_row_bytes))), "long-records"
    )
    for index, (bits,) in enumerate(bucketed.select("_bits").distinct().collect()):
        bucket = bucketed.filter(col("_bits") == bits).drop("_bits")
        _write(
            bucket,
            path,
            "append" if index else "overwrite",
            max(max_file_bytes >> bits, 1),
        )


def copy_csv(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite ``target`` with a byte-for-byte copy of the ``source`` files, without parsing."""
    content = col("content")
    # Strip the trailing newline, since the text writer appends one to each value.
    body = substr(content, lit(1), length(content) - 1).cast("string")
    writer = _part_files(spark, source).select(body).write.mode("overwrite")
    writer.options(lineSep="\n", maxRecordsPerFile=1).text(target)
    for name in files.list_names(spark, target):
        if name.endswith(".txt"):
            stem = files.join(target, name.removesuffix(".txt"))
            files.rename(spark, f"{stem}.txt", f"{stem}.csv")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``; empty fields in string columns become empty strings.

    The read fails if a header does not match ``schema`` or a value has the wrong type.
    """
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).fillna("")


def stored_schema(spark: SparkSession, path: str, declared: str) -> StructType:
    """Return the schema of the files at ``path``; columns not in ``declared`` are strings."""
    if not any(name.endswith(".csv") for name in files.list_names(spark, path)):
        raise FileNotFoundError(f"no processed CSV files found at {path}")
    header = spark.read.options(**_DIALECT).csv(path)
    schema = StructType.fromDDL(declared)
    require_columns(header, schema.names, path)
    return StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header.columns
        ]
    )


def read_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``record`` at ``path`` as raw text, excluding headers and line terminators."""
    texts = spark.read.text(path, wholetext=True)
    records = texts.select(
        posexplode(split_records(col("value"))).alias("position", "record")
    )
    return records.filter(col("position") > 0).select("record")


def _write(rows: DataFrame, path: str, mode: str, records_per_file: int) -> None:
    writer = rows.write.mode(mode).options(**_DIALECT, **_VERBATIM)
    writer.option("maxRecordsPerFile", records_per_file).csv(path)


def _part_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, format="binaryFile")
