"""Parse the source files' CSV dialect and read files with a header row using a declared schema.

Lines are split with SQL expressions because Spark's CSV parser fails the job on a line with too many fields and parses
strings like ``7d`` as numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from racelake.sources.schemas import column_types, header_line

NULL_MARKER = "\\N"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'

# If all quotes are balanced and no pair encloses a comma, every comma in the line is a delimiter.
_NO_QUOTED_COMMA = r'\A[^"]*+(?:"[^",]*+"[^"]*+)*+\z'
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_NON_FINITE_LITERALS = ("NaN", "Inf", "-Inf", "Infinity", "-Infinity")


def with_raw_fields(lines: DataFrame, column: str, field_count: int) -> DataFrame:
    """Add each line's first ``field_count`` fields as unquoted string columns ``text_0``, ``text_1`` and so on.

    Empty unquoted fields and ``\\N`` become null.

    Each field has its own expression because Spark has no codegen for higher-order array functions.
    The expressions are SQL strings, which take one JVM call where Column objects take dozens per field.
    """
    field_pattern = f"(?:{QUOTED_FIELD_PATTERN})?+[^,]*+"
    leading_fields = f"regexp_extract(',' || `{column}`, r'(?:,{field_pattern}){{1,{field_count}}}', 0)"
    quote_aware_split = f"regexp_extract_all({leading_fields}, r',({field_pattern})')"
    simple_split = f"split(`{column}`, ',', {field_count + 1})"
    fields_expr = f"if(`{column}` RLIKE r'{_NO_QUOTED_COMMA}', {simple_split}, {quote_aware_split}) AS _fields"

    def unquote_field(field: str) -> str:
        return f"""CASE WHEN {field} IN ('', r'{NULL_MARKER}', r'"{NULL_MARKER}"') THEN NULL
            WHEN {field} LIKE '"%"' THEN replace(substr({field}, 2, length({field}) - 2), '""', '"') ELSE {field} END"""

    text_exprs = (
        f"{unquote_field(f'get(_fields, {i})')} AS text_{i}" for i in range(field_count)
    )
    return lines.selectExpr("*", fields_expr).selectExpr(
        "* EXCEPT (_fields)", *text_exprs
    )


def typed_field_exprs(schema: str) -> dict[str, str]:
    """Return a SQL cast per schema column over ``with_raw_fields`` output. Missing or invalid values become null."""

    def cast_field(field: str, data_type: str) -> str:
        cast_expr = f"try_cast({field} AS {data_type})"
        if data_type != "double":
            return cast_expr
        is_finite = f"{field} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_expr}) < double('Infinity')"
        return f"CASE WHEN {is_finite} OR {field} IN {_NON_FINITE_LITERALS} THEN {cast_expr} END"

    return {
        name: cast_field(f"text_{i}", data_type)
        for i, (name, data_type) in enumerate(column_types(schema).items())
    }


def parse_csv_column(lines: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse each batch or streaming line into one typed row, even if it is malformed.

    Fields are mapped to columns by position; extra fields are ignored.
    """
    exprs = [f"{expr} AS `{name}`" for name, expr in typed_field_exprs(schema).items()]
    # The generator blocks predicate pushdown. With a plain projection, each pushed filter would split the line again.
    return with_raw_fields(lines, column, len(exprs)).selectExpr(
        f"inline(array(struct({', '.join(exprs)})))"
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file, or a directory of part files, with one row per data line.

    Blank lines and repeated headers are skipped. Fields are mapped by position, so a file whose header
    differs from the schema fails the read instead of loading into the wrong columns.
    """
    first_row = spark.read.text(path).where("trim(value) <> ''").first()
    header = first_row.value if first_row else header_line(schema)
    if header.replace('"', "").lower() != header_line(schema).lower():
        raise ValueError(f"The header of {path} is not {header_line(schema)}.")
    # No line contains a carriage return, so each is read as one field. Spark still validates every part file's header.
    reader = spark.read.schema(StructType().add(header, "string"))
    lines = reader.csv(path, sep="\r", quote="", header=True, enforceSchema=False).toDF(
        "line"
    )
    return parse_csv_column(lines.where(col("line") != header), "line", schema)
