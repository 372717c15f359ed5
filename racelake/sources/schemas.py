"""Explicit schemas for all inputs, avoiding the extra scan and inconsistent types of schema inference."""

# Composite keys identifying a driver or a team in a race.
DRIVER_ENTRY_KEY = ("race_id", "driver_id")
TEAM_ENTRY_KEY = ("race_id", "constructor_id")

_LAP_FIELDS = "race_id bigint, driver_id bigint, lap int, lap_position int, lap_time string, lap_ms int"
_STANDING_FIELDS = (
    "points double, standing_position int, position_text string, wins int"
)

# The 14 source tables, with their columns in file order.
SOURCE_SCHEMAS = {
    "circuits": (
        "circuit_id bigint, circuit_ref string, full_name string, locality string, country string, "
        "lat double, lng double, alt int, url string"
    ),
    "constructor_results": (
        "constructor_result_id bigint, race_id bigint, constructor_id bigint, points double, status_text string"
    ),
    "constructor_standings": f"standing_id bigint, race_id bigint, constructor_id bigint, {_STANDING_FIELDS}",
    "constructors": "constructor_id bigint, constructor_ref string, full_name string, nationality string, url string",
    "driver_standings": f"standing_id bigint, race_id bigint, driver_id bigint, {_STANDING_FIELDS}",
    "drivers": (
        "driver_id bigint, driver_ref string, car_number int, code string, forename string, surname string, "
        "dob date, nationality string, url string"
    ),
    "lap_times": _LAP_FIELDS,
    "pit_stops": (
        "race_id bigint, driver_id bigint, stop_no int, lap int, clock_time string, duration string, stop_ms int"
    ),
    "qualifying": (
        "qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, car_number int, "
        "qualifying_position int, q1 string, q2 string, q3 string"
    ),
    "races": (
        "race_id bigint, season int, race_round int, circuit_id bigint, full_name string, race_date date, "
        "start_time string, url string, fp1_date date, fp1_time string, fp2_date date, fp2_time string, "
        "fp3_date date, fp3_time string, quali_date date, quali_time string, sprint_date date, sprint_time string"
    ),
    "results": (
        "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, car_number int, grid int, "
        "finish_position int, position_text string, position_order int, points double, laps int, "
        "race_time string, race_ms int, fastest_lap int, fastest_lap_rank int, fastest_lap_time string, "
        "fastest_lap_speed double, status_id bigint"
    ),
    "seasons": "season int, url string",
    "sprint_results": (
        "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, car_number int, grid int, "
        "finish_position int, position_text string, position_order int, points double, laps int, "
        "race_time string, race_ms int, fastest_lap int, fastest_lap_time string, status_id bigint"
    ),
    "statuses": "status_id bigint, status_text string",
}

# A lap event from the timing feed: the lap fields plus the lap's end timestamp and slice number.
LAP_EVENT_SCHEMA = f"{_LAP_FIELDS}, lap_timestamp timestamp, slice_no int"

# Schemas of the Parquet tables in an archive directory.
ARCHIVE_SCHEMAS = {
    **{
        table: SOURCE_SCHEMAS[table]
        for table in (
            "circuits",
            "constructors",
            "drivers",
            "pit_stops",
            "qualifying",
            "races",
            "results",
            "statuses",
        )
    },
    "constructor_links": "src bigint, dst bigint, relationship string",
    "csv_lines": "line_id bigint, file_name string, line_text string",
    "lap_times": LAP_EVENT_SCHEMA,
    "standings": f"standing_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, {_STANDING_FIELDS}",
}

# Schemas of the files stored as raw lines in an archive's csv_lines table.
LINE_FILE_SCHEMAS = {
    "constructor_results.csv": SOURCE_SCHEMAS["constructor_results"],
    "lap_upload.csv": SOURCE_SCHEMAS["lap_times"],
    "seasons.csv": SOURCE_SCHEMAS["seasons"],
    "sprint_results.csv": SOURCE_SCHEMAS["sprint_results"],
}


def column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema string into an ordered mapping of column name to type."""
    return dict(field.split() for field in schema.split(","))


def header_line(schema: str) -> str:
    """Return the CSV header line for a schema."""
    return ",".join(column_types(schema))
