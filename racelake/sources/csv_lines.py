"""Parse and validate CSV lines stored in a table with the columns ``line_id``, ``file_name`` and ``line_text``."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, regexp_replace, size, split, when

from racelake.sources.csv_files import (
    QUOTED_FIELD_PATTERN,
    parse_csv_column,
    typed_field_exprs,
    with_raw_fields,
)
from racelake.sources.schemas import LINE_FILE_SCHEMAS, column_types, header_line

# Patterns for numbers guaranteed to parse as each type. Other values fall back to the parser.
_NUMBER_PATTERNS = {
    "int": "[0-9]{1,9}+",
    "bigint": "[0-9]{1,18}+",
    "double": r"[0-9]{1,99}+(?:\.[0-9]++)?+",
}


def filter_data_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Return the lines of the given file, excluding empty lines and the header."""
    header = header_line(LINE_FILE_SCHEMAS[file_name])
    return lines.where(
        (col("file_name") == file_name) & ~col("line_text").isin("", header)
    )


def parse_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse each data line into a typed row. Missing and unparsable fields become null; extra fields are ignored."""
    return parse_csv_column(
        filter_data_lines(lines, file_name), "line_text", LINE_FILE_SCHEMAS[file_name]
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Count each known file's lines by validation result, exposing errors that a permissive load would hide."""
    classified_dfs = (
        _classify_lines(lines, file_name, schema)
        for file_name, schema in LINE_FILE_SCHEMAS.items()
    )
    return (
        reduce(DataFrame.unionByName, classified_dfs)
        .groupBy("file_name", "verdict")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def _classify_lines(lines: DataFrame, file_name: str, schema: str) -> DataFrame:
    types = column_types(schema)
    text = col("line_text")
    # Fast path: a single regex validates almost every line, so only non-matching lines are split and parsed.
    unmatched_text = when(~text.rlike(_valid_line_pattern(schema)), text)
    file_lines = lines.where(col("file_name") == file_name).withColumn(
        "suspect", unmatched_text
    )
    field_count = size(
        split(regexp_replace("suspect", f"(?<![^,]){QUOTED_FIELD_PATTERN}", ""), ",")
    )
    parsed_df = with_raw_fields(file_lines, "suspect", len(types)).withColumn(
        "fields", field_count
    )
    indexed_exprs = enumerate(typed_field_exprs(schema).values())
    cast_failed_sql = " OR ".join(
        f"text_{i} <> '' AND {expr} IS NULL" for i, expr in indexed_exprs
    )
    verdict = (
        when(isnull("suspect"), "ok")
        .when(text == "", "empty")
        .when(text == header_line(schema), "header")
        .when(col("fields") < len(types), "too_few_fields")
        .when(col("fields") > len(types), "too_many_fields")
        .when(F.expr(cast_failed_sql), "bad_number")
        .otherwise("ok")
    )
    return parsed_df.select("file_name", "line_id", verdict.alias("verdict"))


def _valid_line_pattern(schema: str) -> str:
    def field_pattern(dtype: str) -> str:
        return (
            rf"{_NUMBER_PATTERNS[dtype]}|\\N"
            if dtype in _NUMBER_PATTERNS
            else f'{QUOTED_FIELD_PATTERN}|[^",]*+'
        )

    return (
        r"\A"
        + ",".join(
            f"(?:{field_pattern(dtype)})" for dtype in column_types(schema).values()
        )
        + r"\z"
    )
