"""Validate and parse delivered CSV files, given as rows with ``file_id`` and ``content`` columns.

Each file is validated and split into records in the task that scans it, without a shuffle. Only
records from large ``content`` values are repartitioned before their fields are parsed. A file may
also arrive as several chunks of whole records, each with a ``piece_no`` and a copy of the
``header``; the same rules apply.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_max,
    array_position,
    arrays_zip,
    col,
    concat_ws,
    count_if,
    get,
    is_valid_utf8,
    lit,
    map_from_entries,
    min_by,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    shiftleft,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from redletter.functions.csv_text import (
    count_fields,
    has_open_quote,
    split_fields,
    split_records,
    deduplicate_column_names,
)
from redletter.functions.planning import with_pushdown_barrier, constant_array
from redletter.functions.values import MISSING_MARKERS
from redletter.model import CLEANED_COLUMNS, EXTRAS, RAW_COLUMNS
from redletter.operators.cleaning import markers_to_null
from redletter.operators.numbering import with_row_number
from redletter.operators.skew import broadcast_if_small
from redletter.sources.scratch import materialise

STATUS_OK = "ok"
STATUSES = (
    "bad_encoding",
    "open_quote",
    "empty",
    "missing_column",
    "long_record",
    STATUS_OK,
)
RECORD_ORDER = ("file_id", "record_no")
LARGE_FILE_BYTES = 8 << 20


def validate_files(files: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each row, plus counts and ``extra_names`` if it is ``ok``.

    Failure statuses, in order of precedence: ``bad_encoding`` (not UTF-8), ``open_quote`` (ends
    inside a quoted field), ``empty`` (no header), ``missing_column`` and ``long_record`` (more
    fields than the header). Reordered or extra columns and short records are allowed.
    """
    records = col("_records")
    header = col("_header")
    field_counts = col("_widths")
    status = (
        when(~is_valid_utf8(col("content").cast("string")), "bad_encoding")
        .when(has_open_quote(try_element_at(records, lit(-1))), "open_quote")
        .when(header.isNull(), "empty")
        .when(
            size(array_except(constant_array(RAW_COLUMNS), header)) > 0,
            "missing_column",
        )
        .when(array_max(field_counts) > size(header), "long_record")
        .otherwise(STATUS_OK)
    )
    metrics = {
        "n_records": (size(field_counts) - 1).cast("bigint"),
        "n_short": size(F.filter(field_counts, lambda n: n < field_counts[0])).cast(
            "bigint"
        ),
        "n_extra_columns": field_counts[0] - len(RAW_COLUMNS),
        "extra_names": array_except(
            deduplicate_column_names(header), constant_array(CLEANED_COLUMNS)
        ),
    }
    parsed = _split_into_records(files).withColumn(
        "_widths", transform(records, count_fields)
    )
    is_valid = col("status") == STATUS_OK
    return parsed.withColumn("status", status).select(
        *files.columns,
        "status",
        *[when(is_valid, metric).alias(name) for name, metric in metrics.items()],
    )


class ValidatedFiles:
    """Delivered files with a materialised validation report, so each file is validated only once.

    Attributes:
        report: One row of ``validate_files`` output per file, without the content.
        has_extras: Whether any valid file has extra columns.
        n_records: The total number of records in valid files.
    """

    def __init__(self, files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES):
        self._files = files
        self._is_large = octet_length("content") > large_file_bytes
        report = (
            validate_files(files)
            .withColumn("is_large", self._is_large)
            .drop("content", "header")
        )
        if "piece_no" in files.columns:
            report = _aggregate_by_file(report)
        observation = Observation()
        observed_report = report.observe(
            observation,
            count_if("is_large").alias("large"),
            count_if(col("status") != STATUS_OK).alias("rejected"),
            count_if(size("extra_names") > 0).alias("with_extras"),
            F.sum("n_records").alias("records"),
        )
        self.report = materialise(observed_report, "file-checks")
        self.has_extras = bool(observation.get.get("with_extras"))
        self.n_records = observation.get.get("records") or 0
        self._has_large = bool(observation.get.get("large"))
        reasons = self.report.filter(col("status") != STATUS_OK).select(
            "file_id", "status"
        )
        self._reasons = broadcast_if_small(
            reasons, observation.get.get("rejected") or 0
        )

    def rejected(self) -> DataFrame:
        """Return the files that failed validation in full, with their status as ``reason``."""
        return self._files.join(self._reasons.toDF("file_id", "reason"), "file_id")

    def extra_columns(self) -> DataFrame:
        """Return each extra ``column_name`` and its ``position`` in order of first appearance."""
        occurrences = self.report.select(
            "file_id", posexplode("extra_names").alias("at", "column_name")
        )
        first_seen = occurrences.groupBy("column_name").agg(
            F.min(struct("file_id", "at")).alias("first")
        )
        numbered = with_row_number(first_seen, ["first"], "position")
        return numbered.select(col("position").cast("int"), "column_name")

    def records(self, with_extras: bool = False) -> DataFrame:
        """Return the data records of valid files as string columns, numbered from 1 per file.

        Columns are matched by header name, using the first of any duplicates. Missing-value markers
        and fields absent from short records become null; other values are unchanged.
        ``with_extras`` adds the remaining values as ``extras``. In a chunked file, record numbers
        have gaps between chunks.
        """
        valid_files = self._files.join(self._reasons, "file_id", "left_anti")
        raw_records = _explode_records(valid_files)
        if self._has_large:
            large_file_records = _explode_records(
                valid_files.filter(self._is_large)
            ).repartition(*RECORD_ORDER)
            raw_records = _explode_records(valid_files.filter(~self._is_large)).union(
                large_file_records
            )

        parsed = raw_records.withColumn(
            "_fields", with_pushdown_barrier(split_fields(col("_record")))
        )
        column_exprs = [
            f"get(_fields, _positions[{i}]) AS {name}"
            for i, name in enumerate(RAW_COLUMNS)
        ]
        extras = (
            [extra_columns_to_json(col("_names"), col("_fields"))]
            if with_extras
            else []
        )
        projected = parsed.select(*RECORD_ORDER, *map(F.expr, column_exprs), *extras)
        return markers_to_null(projected, RAW_COLUMNS)


def extra_columns_to_json(names: Column, values: Column) -> Column:
    """Serialise non-missing values outside the calendar schema to a JSON object, or null if none.

    Extra columns stay in this format up to the warehouse, regardless of how many there are.
    """

    def is_extra(pair: Column) -> Column:
        in_schema = array_contains(constant_array(CLEANED_COLUMNS), pair["key"])
        return ~in_schema & ~array_contains(
            constant_array(MISSING_MARKERS), pair["value"]
        )

    pairs = F.filter(arrays_zip(names.alias("key"), values.alias("value")), is_extra)
    return nullif(to_json(map_from_entries(pairs)), lit("{}")).alias(EXTRAS)


def _split_into_records(files: DataFrame) -> DataFrame:
    text = col("content").cast("string")
    if "header" in files.columns:
        text = concat_ws("", col("header").cast("string"), text)
    with_records = files.withColumn("_records", split_records(text))
    return with_records.withColumn("_header", split_fields(get("_records", 0)))


def _aggregate_by_file(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk reports per file, taking the highest-precedence status and summing counts."""
    file_status = min_by(
        "status", array_position(constant_array(STATUSES), col("status"))
    )
    metrics = {name: F.sum(name) for name in ("n_records", "n_short")}
    metrics |= {name: F.max(name) for name in ("n_extra_columns", "extra_names")}
    agg_exprs = {
        name: F.max(name) for name in chunks.drop("file_id", "piece_no").columns
    }
    agg_exprs |= {
        name: when(file_status == STATUS_OK, metric) for name, metric in metrics.items()
    }
    agg_exprs["status"] = file_status
    return chunks.groupBy("file_id").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def _explode_records(valid_files: DataFrame) -> DataFrame:
    """Explode files into one row per data record, with schema column positions and header names."""
    header = col("_header")
    layout = {
        "_positions": transform(
            constant_array(RAW_COLUMNS),
            lambda name: array_position(header, name).cast("int") - 1,
        ),
        "_names": when(
            size(header) > len(RAW_COLUMNS), deduplicate_column_names(header)
        ),
    }
    piece_no = zeroifnull("piece_no") if "piece_no" in valid_files.columns else lit(0)
    # With plain posexplode, Spark would infer a filter that splits every file a second time.
    records = posexplode_outer("_records")
    return (
        _split_into_records(valid_files)
        .withColumns(layout | {"_first": shiftleft(piece_no.cast("bigint"), 32)})
        .select("file_id", "_first", *layout, records.alias("_index", "_record"))
        .filter(col("_index") > 0)
        .withColumn("record_no", col("_first") + col("_index"))
    )
