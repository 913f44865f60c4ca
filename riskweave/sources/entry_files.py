"""Parse application files sent by branches, stored as one row per file with the full CSV text in ``content``.

Parsing uses Spark string functions because Spark's CSV reader cannot handle a different header per file,
and each rejected line must be reported with its line number and reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.arrays import array_literal
from riskweave.functions.numeric import is_finite
from riskweave.operators.reshape import with_computed_once
from riskweave.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_SCHEMA,
    double_columns,
    string_columns,
)

# Sort order that determines the latest version of an application.
LINE_ORDER = ("sent_at", "file_id", "line_no")

_NUMERIC_COLUMNS = double_columns(APPLICATION_SCHEMA)
_STRING_COLUMNS = string_columns(APPLICATION_SCHEMA)
_DECLARED_COLUMNS = [APPLICANT_ID, *_NUMERIC_COLUMNS, *_STRING_COLUMNS]

_LINES_PER_CHUNK = 500

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def with_header(entry_files: DataFrame) -> DataFrame:
    """Add ``header``, the lower-case column names in each file's first line (empty if it is blank or badly quoted)."""
    first_line = F.substring_index(
        _normalise_line_endings(F.substring_index("content", "\n", 2)), "\n", 1
    )
    return _parse_header(with_computed_once(entry_files, first_line=first_line))


def parse_lines(entry_files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its ``line_no``, ``status`` and, if rejected, raw ``line``.

    The status is the first that applies: ``bad_shape`` (field count differs from the header, or malformed quoting),
    ``bad_key`` (no valid 64-bit applicant ID), ``bad_number`` (a numeric field is not a finite decimal) or ``ok``.
    Only ``ok`` lines have parsed values; :func:`as_applications` expands them into columns.
    """
    lines = _split_lines(_with_column_positions(_split_into_chunks(entry_files)))
    declared_fields = F.transform(
        F.transform("positions", lambda position: F.get("fields", position)),
        _empty_to_null,
    )
    lines = with_computed_once(lines, declared=declared_fields)

    numeric_fields = F.slice("declared", 2, len(_NUMERIC_COLUMNS))
    lines = with_computed_once(
        lines,
        key=_parse_integer(F.col("declared")[0]),
        numbers=F.transform(numeric_fields, _parse_decimal),
    )
    status = (
        F.when(F.col("fields").isNull(), "bad_shape")
        .when(F.col("key").isNull(), "bad_key")
        .when(
            F.size(F.array_compact("numbers"))
            < F.size(F.array_compact(numeric_fields)),
            "bad_number",
        )
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return with_computed_once(lines, status=status).select(
        *LINE_ORDER,
        "file_name",
        "status",
        F.when(~is_valid, F.col("line")).alias("line"),
        F.when(is_valid, F.col("key")).alias(APPLICANT_ID),
        F.when(is_valid, F.col("numbers")).alias("numbers"),
        F.when(
            is_valid,
            F.slice("declared", 2 + len(_NUMERIC_COLUMNS), len(_STRING_COLUMNS)),
        ).alias("texts"),
    )


def as_applications(
    lines: DataFrame, passthrough_columns: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Expand parsed lines into typed application columns. Empty fields and missing columns become null."""
    column_exprs = {
        name: f"numbers[{index}]" for index, name in enumerate(_NUMERIC_COLUMNS)
    }
    column_exprs |= {
        name: f"texts[{index}]" for index, name in enumerate(_STRING_COLUMNS)
    }
    return lines.selectExpr(
        *passthrough_columns,
        *(
            f"{column_exprs.get(name, name)} AS {name}"
            for name in APPLICATION_SCHEMA.names
        ),
    )


def get_valid_applications(lines: DataFrame) -> DataFrame:
    """Return the applications from valid lines, including the :data:`LINE_ORDER` columns."""
    return as_applications(lines.where("status = 'ok'"))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines with their file, line number and reason so the branch can correct them."""
    return lines.where("status != 'ok'").selectExpr(
        "file_id", "file_name", "line_no", "status AS reason", "line"
    )


def infer_column_types(entry_files: DataFrame) -> DataFrame:
    """Infer the type of each column in each file and compare it with the declared type.

    ``conflicts`` flags columns where only one of the two types is string, so encoding would differ from training.
    """
    field = F.col("field")
    counts = (
        _split_lines(_split_into_chunks(entry_files))
        .select("file_id", F.posexplode("fields").alias("position", "field"))
        .groupBy("file_id", "position")
        .agg(
            F.count_if(field != "").alias("filled"),
            F.count_if(field == "").alias("blank"),
            F.count(_parse_decimal(field)).alias("decimals"),
            F.count(_parse_integer(field)).alias("integers"),
        )
    )
    inferred_type = (
        F.when(F.col("decimals") < F.col("filled"), "string")
        .when(F.col("integers") == F.col("filled") + F.col("blank"), "bigint")
        .otherwise("double")
    )
    headers_df = with_header(entry_files).select(
        "file_id", F.posexplode("header").alias("position", "column_name")
    )
    first_positions_df = headers_df.groupBy("file_id", "column_name").agg(
        F.min("position").alias("position")
    )
    column_stats_df = first_positions_df.join(
        counts.withColumn("inferred_type", inferred_type),
        ["file_id", "position"],
        "left",
    )

    types = [column.dataType.simpleString() for column in APPLICATION_SCHEMA]
    types_by_name = F.map_from_arrays(
        array_literal(APPLICATION_SCHEMA.names, "string"),
        array_literal(types, "string"),
    )
    declared_type = F.try_element_at(types_by_name, F.col("column_name"))
    has_conflict = (F.col("inferred_type") == "string") != (declared_type == "string")
    return column_stats_df.fillna(0, ["filled", "blank"]).select(
        "file_id",
        "column_name",
        "filled",
        "blank",
        "inferred_type",
        declared_type.alias("declared_type"),
        F.coalesce(has_conflict, F.lit(False)).alias("conflicts"),
    )


def _normalise_line_endings(text: Column) -> Column:
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def _parse_header(df: DataFrame) -> DataFrame:
    line = F.regexp_replace(F.lower("first_line"), f"^{_BYTE_ORDER_MARK}", "")
    names = F.when(F.col("header_line") != "", _split_fields(F.col("header_line")))
    parsed_df = with_computed_once(
        with_computed_once(df, header_line=line), header=F.coalesce(names, F.array())
    )
    return parsed_df.drop("first_line", "header_line")


def _split_into_chunks(entry_files: DataFrame) -> DataFrame:
    """Split each file into chunks of ``lines``, each with its ``first_line_no`` and the file's ``header``.

    Chunks are repartitioned before parsing so that one very large file does not cause a straggler task.
    """
    files_df = with_computed_once(
        entry_files, all_lines=F.split(_normalise_line_endings(F.col("content")), "\n")
    )
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("all_lines"), F.lit(2)), F.lit(_LINES_PER_CHUNK)
    )
    chunks = files_df.withColumn("first_line_no", F.explode(chunk_starts)).select(
        "file_id",
        "file_name",
        "sent_at",
        "first_line_no",
        F.col("all_lines")[0].alias("first_line"),
        F.slice("all_lines", F.col("first_line_no"), _LINES_PER_CHUNK).alias("lines"),
    )
    return _parse_header(chunks.repartition("file_id", "first_line_no"))


def _with_column_positions(chunks: DataFrame) -> DataFrame:
    """Add ``positions``, the zero-based index of each declared column's first header occurrence, or -1 if missing."""
    names = F.array_join(
        F.transform("header", lambda name: F.replace(name, F.lit(","), F.lit(" "))), ","
    )
    header_positions = F.transform(
        array_literal(_DECLARED_COLUMNS, "string"),
        lambda name: F.find_in_set(name, F.col("names")) - 1,
    )
    schema_positions = array_literal(
        map(APPLICATION_SCHEMA.names.index, _DECLARED_COLUMNS), "int"
    )
    positions = F.when(
        F.col("names") == ",".join(APPLICATION_SCHEMA.names), schema_positions
    ).otherwise(header_positions)
    return with_computed_once(
        with_computed_once(chunks, names=names), positions=positions
    )


def _split_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into non-empty lines and add ``fields``, which is null for malformed lines."""
    lines = chunks.select("*", F.posexplode("lines").alias("offset", "line")).where(
        "line != ''"
    )
    lines = with_computed_once(
        lines,
        cut=_split_fields(F.col("line")),
        line_no=F.col("first_line_no") + F.col("offset"),
    )
    return with_computed_once(
        lines, fields=F.when(F.size("cut") == F.size("header"), F.col("cut"))
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, unquote)
    )


def _empty_to_null(field: Column) -> Column:
    return F.when(field != "", field)


def _parse_integer(field: Column) -> Column:
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def _parse_decimal(field: Column) -> Column:
    number = field.try_cast("double")
    return F.when(field.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
