"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from racelake.sources.schemas import LINE_FILE_SCHEMAS, column_types, header_line

FINISH_POSITION = "coalesce(finish_position, position_order)"
DRIVER_NAME = "concat_ws(' ', forename, surname)"

# Results with the season, round and circuit of their race; these are null if no race matches.
RESULTS_WITH_RACES = "(SELECT results.*, season, race_round, circuit_id FROM results LEFT JOIN races USING (race_id))"

# Splits a line into a list of unquoted strings. \N and empty unquoted fields become null.
CSV_FIELDS = r"""list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END, '\N'))"""


def lap_ms(column: str) -> str:
    """Return SQL that parses an M:SS.mmm string to milliseconds."""
    return _duration_ms_sql(column, r"[0-9]+:[0-9]{2}\.[0-9]{3}", (60_000, 1_000, 1))


def race_time_ms_sql(column: str) -> str:
    """Return SQL that parses an H:MM:SS.mmm string to milliseconds."""
    return _duration_ms_sql(
        column, r"[0-9]+:[0-9]{2}:[0-9]{2}\.[0-9]{3}", (3_600_000, 60_000, 1_000, 1)
    )


def era_sql(season: str) -> str:
    """Return SQL that maps a season to its engine era."""
    return f"""CASE WHEN {season} < 1977 THEN 'pre-turbo' WHEN {season} <= 1988 THEN 'turbo'
        WHEN {season} <= 2005 THEN 'V10' WHEN {season} <= 2013 THEN 'V8' WHEN {season} > 2013 THEN 'hybrid' END"""


def cast_csv_field_sql(field: str, data_type: str) -> str:
    """Return SQL that casts a CSV field to its type. Integers are validated first, as DuckDB would round 7.5."""
    if data_type in ("int", "bigint"):
        return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {data_type}) END"
    return f"try_cast({field} AS {data_type})"


def parse_file_sql(file_name: str) -> str:
    """Return a subquery that parses one file's data lines in ``csv_lines`` into typed columns."""
    schema = LINE_FILE_SCHEMAS[file_name]
    columns = (
        f"{cast_csv_field_sql(f'fields[{index}]', data_type)} AS {name}"
        for index, (name, data_type) in enumerate(column_types(schema).items(), 1)
    )
    return f"""(SELECT {", ".join(columns)} FROM (
        SELECT {CSV_FIELDS} AS fields FROM csv_lines
        WHERE file_name = '{file_name}' AND line_text NOT IN ('', '{header_line(schema)}')))"""


def _duration_ms_sql(column: str, pattern: str, units_ms: tuple[int, ...]) -> str:
    parts = (
        f"try_cast(regexp_split_to_array({column}, '[:.]')[{index}] AS double) * {unit_ms}"
        for index, unit_ms in enumerate(units_ms, 1)
    )
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({' + '.join(parts)} AS int) END"


# Laps with a non-null time, either recorded or parsed from the lap time string.
TIMED_LAPS = f"""(
    SELECT *, coalesce(lap_ms, {lap_ms("lap_time")}) AS lap_time_ms FROM lap_times WHERE lap_time_ms IS NOT NULL)"""
