"""Parse timing strings into integer milliseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# M:SS.mmm, H:MM:SS.mmm and HH:MM:SS. Unlike $, \z does not accept a trailing newline.
LAP_TIME_PATTERN = r"\A[0-9]+:[0-9]{2}\.[0-9]{3}\z"
RACE_TIME_PATTERN = r"\A[0-9]+:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
CLOCK_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def lap_time_to_ms(column: str) -> Column:
    """Parse a lap time, e.g. ``1:32.456`` to 92456. Returns null for other formats or on int overflow."""
    return _to_ms(column, LAP_TIME_PATTERN, MINUTE_MS, [(2, SECOND_MS), (3, 1)])


def race_time_to_ms(column: str) -> Column:
    """Parse a race time, e.g. ``1:34:50.616`` to 5690616. Gaps such as ``+5.478`` are not durations and return null."""
    return _to_ms(
        column, RACE_TIME_PATTERN, HOUR_MS, [(2, MINUTE_MS), (2, SECOND_MS), (3, 1)]
    )


def clock_time_to_ms(column: str) -> Column:
    """Parse a time of day such as ``14:10:00`` into milliseconds since midnight. Returns null if it is invalid."""
    return _to_ms(column, CLOCK_TIME_PATTERN, HOUR_MS, [(2, MINUTE_MS), (2, SECOND_MS)])


def _to_ms(
    column: str,
    pattern: str,
    leading_unit_ms: int,
    trailing_fields: list[tuple[int, int]],
) -> Column:
    """Convert a string matching ``pattern`` to milliseconds. ``trailing_fields`` holds ``(width, unit_ms)`` pairs.

    Only the leading field varies in width, so one regex match suffices and the rest are sliced by offset from the end.
    """
    # Every field is cast to int and multiplied as a bigint, so the sum cannot overflow.
    terms = [
        f"try_cast(substring_index(`{column}`, ':', 1) AS int) * {leading_unit_ms}L"
    ]
    end_offset = 0
    for width, unit_ms in reversed(trailing_fields):
        terms.append(
            f"try_cast(substring(`{column}`, -{end_offset + width}, {width}) AS int) * {unit_ms}L"
        )
        end_offset += width + 1
    return expr(
        f"CASE WHEN `{column}` RLIKE r'{pattern}' THEN try_cast({' + '.join(terms)} AS int) END"
    )
