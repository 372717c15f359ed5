"""Generate small synthetic racing tables with nulls, duplicates, ties, orphaned foreign keys and malformed text."""

import random
from datetime import UTC, date, datetime, timedelta

from racelake.sources.schemas import LINE_FILE_SCHEMAS, column_types, header_line

SEASONS = (1969, 1976, 1977, 1978, 1989, 2013, 2014, 2021, 2022, 2024, 2025)
CIRCUIT_IDS = range(1, 7)
DRIVER_IDS = (-3, 0, *range(1, 13), 2**62)
CONSTRUCTOR_IDS = (-(2**62), *range(0, 19))
RACE_IDS = (-5, *range(0, 58), 2**40)

COUNTRIES = ("Monaco", "monaco ", "Italy", "ITALY", "Île Sud", "ÎLE SUD", "USA")
NAMES = (
    "Ada",
    "ada",
    " Ada",
    "Éva",
    'Jo "Ace", Jr',
    "",
    "back\\slash",
    "#1",
    "x" * 300,
)
STATUSES = ("Finished", "+1 Lap", "Engine", "engine", "Gearbox", "Collision")
MALFORMED_TIMES = (
    "",
    "59.999",
    " 1:30.000",
    "1:30.00",
    "１:30.000",
    "35791:23.648",
    "99999999999:00.000",
    "+7.312",
)
MALFORMED_NUMBERS = (
    "x",
    "7.5",
    "",
    '""',
    "\\N",
    '"\\N"',
    '"4"',
    "2147483648",
    "9" * 20,
    "-2",
    "+3",
    '"1,5"',
)
EDGE_CASE_TEXT_FIELDS = (
    '"a, ""b"""',
    '""',
    "",
    "\\N",
    " padded ",
    "pénalité",
    '"1:31.000"',
    f'"{"long, " * 2000}"',
)


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.between = self.random.randint

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def id_among(self, valid_ids) -> int:
        return self.pick((900, 901)) if self.sometimes(0.04) else self.pick(valid_ids)

    def holed(self, **values) -> dict:
        return {
            name: None if self.sometimes(0.07) else value
            for name, value in values.items()
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 10)

    def lap_time(self) -> str:
        if self.sometimes(0.15):
            return self.pick(
                (*MALFORMED_TIMES, "1:02:03.456", "35791:23.647", "001:75.000")
            )
        return f"1:{self.between(28, 31)}.{self.pick(('000', '500'))}"

    def entry(self) -> dict:
        return self.holed(
            race_id=self.id_among(RACE_IDS),
            driver_id=self.id_among(DRIVER_IDS[:-2] + DRIVER_IDS[-1:]),
            constructor_id=self.id_among(CONSTRUCTOR_IDS[:6]),
        )

    def race(self, race_id: int) -> dict:
        season = self.pick(SEASONS)
        return {"race_id": race_id} | self.holed(
            season=season,
            race_round=self.between(1, 3),
            circuit_id=self.id_among(CIRCUIT_IDS),
            full_name=self.pick(NAMES),
            race_date=date(season, self.pick((3, 10, 12)), 31),
            start_time=self.pick(
                ("13:10:00", "23:59:59", "24:00:00", "9:00:00", "noon")
            ),
        )

    def result(self, result_id: int) -> dict:
        position = self.between(1, 8)
        measures = self.holed(
            grid=self.pick((0, position, position, position + 1, 21, 25)),
            finish_position=self.pick((position, position, position + 1, None)),
            position_text=self.pick(("1", "R", "")),
            position_order=position,
            points=self.pick((0.0, 0.0, 0.1, 0.2, 4.5, 9.0, -1.0)),
            race_time=self.pick(
                (
                    "1:34:50.616",
                    "596:31:23.647",
                    "596:31:23.648",
                    "48:10.250",
                    *MALFORMED_TIMES,
                )
            ),
            race_ms=self.pick((None, 5_400_000)),
            fastest_lap_time=self.lap_time(),
            fastest_lap_speed=self.pick((201.337, 1e-7)),
            status_id=self.id_among(range(len(STATUSES))),
        )
        return {"result_id": result_id} | self.entry() | measures

    def qualifying(self, qualify_id: int) -> dict:
        session_times = {name: self.lap_time() for name in ("q1", "q2", "q3")}
        position = self.between(7, 13)
        return (
            {"qualify_id": qualify_id}
            | self.entry()
            | self.holed(qualifying_position=position, **session_times)
        )

    def standing(self, standing_id: int) -> dict:
        null_overrides = self.pick(
            ({"driver_id": None}, {"constructor_id": None}) * 8 + ({},)
        )
        measures = self.holed(
            points=self.between(0, 30) / 2, standing_position=self.between(1, 9), wins=1
        )
        return {"standing_id": standing_id} | self.entry() | null_overrides | measures

    def lap(
        self,
        race_id: int,
        race_start: datetime,
        first_slice: int,
        driver_id: int,
        lap: int,
    ) -> dict:
        jitter = timedelta(
            seconds=self.pick((0, 0, 5, 10, 20, 100)),
            microseconds=self.pick((0, 0, 0, 1, 999, 1500)),
        )
        slice_no = (
            first_slice
            + (lap >= 8 + driver_id % 2)
            + (self.between(1, 4) if self.sometimes(0.08) else 0)
        )
        return {
            "race_id": race_id,
            "driver_id": driver_id,
            "lap": lap,
            "slice_no": min(slice_no, 8),
        } | self.holed(
            lap_position=self.between(1, 4),
            lap_time=self.lap_time(),
            lap_ms=self.pick((None, 88_000, 88_000, 89_001, 90_500, 2**31 - 1)),
            lap_timestamp=race_start + lap * timedelta(seconds=90) + jitter,
        )

    def laps(self) -> list[dict]:
        # One race spans the Unix epoch; the others span the start of daylight saving time.
        before_dst = datetime(2021, 3, 28, 0, 50, tzinfo=UTC)
        races = (
            (1, datetime(1969, 12, 31, 23, 45, tzinfo=UTC), 4),
            (2, before_dst, 6),
            (3, before_dst, 6),
            (900, before_dst, 6),
        )
        return self.with_repeats(
            [
                self.lap(*race, driver_id, lap)
                for race in races
                for driver_id in DRIVER_IDS[:9]
                for lap in range(1, self.between(8, 24))
                for _ in range(self.pick((0, 1, 1, 1, 1, 2)))
            ]
        )

    def pit_stop(self) -> dict:
        return {
            "race_id": self.pick((1, 2, 2, 900, 7, 8)),
            "driver_id": self.id_among(DRIVER_IDS[:9]),
        } | self.holed(
            stop_no=self.between(1, 3),
            lap=self.between(0, 9),
            duration="21.000",
            stop_ms=self.pick((21_000, 24_001, 2**31 - 1)),
        )

    def line(self, schema: str) -> str:
        if self.sometimes(0.06):
            return self.pick(
                ("", header_line(schema), header_line(schema)[:-3], ",", " ", "#note")
            )
        fields = [
            (
                self.pick(EDGE_CASE_TEXT_FIELDS)
                if dtype == "string"
                else self.pick(
                    MALFORMED_NUMBERS if self.sometimes(0.08) else ("1", "2", "3")
                )
            )
            for dtype in column_types(schema).values()
        ]
        return ",".join(
            self.pick((fields,) * 9 + (fields[:-1], [*fields, ""], [*fields, '"a,b"']))
        )


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every archive table, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    choice = generator.pick
    with_nulls = generator.holed
    files = [file for file in LINE_FILE_SCHEMAS.items() for _ in range(150)]
    wide_lines = [
        (name, first_field + ",1" * 100_000)
        for name in LINE_FILE_SCHEMAS
        for first_field in ("1", '"1"')
    ]
    return {
        "circuits": [
            {"circuit_id": key}
            | with_nulls(
                circuit_ref=choice(("spa", "Spa", "suzuka", "dry")),
                country=choice(COUNTRIES),
            )
            for key in CIRCUIT_IDS
        ],
        "statuses": [
            {"status_id": key, "status_text": text} for key, text in enumerate(STATUSES)
        ],
        "constructors": [
            {"constructor_id": key}
            | with_nulls(full_name=choice(NAMES), nationality=choice(COUNTRIES))
            for key in CONSTRUCTOR_IDS
        ],
        "constructor_links": generator.with_repeats(
            [
                with_nulls(
                    src=generator.id_among(CONSTRUCTOR_IDS),
                    dst=generator.id_among(CONSTRUCTOR_IDS),
                    relationship="split",
                )
                for _ in range(24)
            ]
        ),
        "drivers": [
            {"driver_id": key}
            | with_nulls(
                forename=choice(NAMES),
                surname=choice(NAMES[:2]),
                dob=date(1917, 3, 5),
                nationality=choice(COUNTRIES),
            )
            for key in DRIVER_IDS
        ],
        "races": [generator.race(key) for key in RACE_IDS],
        "results": [generator.result(key) for key in range(700)],
        "qualifying": [generator.qualifying(key) for key in range(600)],
        "standings": [generator.standing(key) for key in range(900)],
        "lap_times": generator.laps(),
        "pit_stops": generator.with_repeats([generator.pit_stop() for _ in range(110)]),
        "csv_lines": [
            {"line_id": key, "file_name": name, "line_text": generator.line(schema)}
            for key, (name, schema) in enumerate([*files, ("notes.csv", "note string")])
        ]
        + [
            {"line_id": key, "file_name": name, "line_text": text}
            for key, (name, text) in enumerate(wide_lines, 1000)
        ],
    }
