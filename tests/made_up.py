"""Helpers for building small test datasets. All rows, including malformed values, are synthetic."""

import json
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.functions.payload import EVENT_FIELDS, Kind
from playmart.sources.schemas import RAW_TABLES, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_parquet_file(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a source dataset from rows keyed by table name. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet_file(source_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(source_dir)


@contextmanager
def unreadable(directories: Iterable[str]) -> Iterator[None]:
    """Temporarily zero out the Parquet files in test-owned directories so that reads fail."""
    files = (
        f
        for directory in directories
        for f in Path(directory.removeprefix("file:")).glob("*.parquet")
    )
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def at(text: str) -> datetime:
    """Parse an ISO timestamp string, as used in the raw tables."""
    return datetime.fromisoformat(text)


def make_delivery_row(delivery_id: int, day_in_april: int, row: tuple) -> tuple:
    """Prefix a raw row with its delivery ID and nightly load timestamp."""
    return (delivery_id, datetime(2024, 4, day_in_april, 0, 30), *row)


def player(
    player_id, first_seen="2024-02-05", country="US", language="en", difficulty="easy"
):
    """Build a raw player row."""
    return (player_id, first_seen, country, language, difficulty)


def session(session_id, player_id, start, end, platform="pc"):
    """Build a raw session row."""
    return (session_id, player_id, start, end, platform)


def event(event_id, player_id, time, name="enemy_killed", version="1.0.0", **payload):
    """Build a raw event row."""
    return (event_id, time, player_id, name, "pc", version, json.dumps(payload))


class RandomTelemetry:
    """Generate random telemetry with low-cardinality IDs and timestamps to force ties and duplicates."""

    PLAYERS = ["hot"] * 8 + ["p1", "p2", "p3", "p4", "p5", "P1", "é", "😀", "", None]
    DAYS = [0, 0, 0, 1, 1, 2, 7, 8, 14, 30, 35, 48, 49, 61, 62, 62]
    MINUTES = [0, 0, 30, 59, 60, 61, 90, 120, 1380, 1410, 1439]
    SECONDS = [0, 0, 0, 0, 0.000001, 0.5, 1, 59, 59.999999]
    LENGTHS = [0, 1, 30, 30, 60, 60, 90, 120, 1440, 1441, 5000, -30]
    UNREADABLE = [
        None,
        "",
        "n/a",
        "2024-02-30",
        "2024-02-05 24:00:00",
        "2024-02-05 10:00",
        "2024",
    ]
    FAR_OFF = ["1969-12-31 23:59:59.5", "1970-01-01", "2099-12-31 23:59:59"]
    NO_OBJECT = [
        None,
        "",
        "null",
        "[1]",
        '"text"',
        "7",
        '{"chapter_id": 1',
        "{} x",
        "{'a': 1}",
    ]
    MISTYPED = [None, "3", 2.5, True, ["x", 1], ["x", None], {"x": 1}, 2**63, []]
    VALUES = {
        Kind.INT: [1, 1, 2, 2, 3, 0, -1, 40],
        Kind.NUM: [0, 1.5, 2, 2.25, -3.5, 1e3],
        Kind.BOOL: [True, False],
        Kind.TEXT: ["crash", "quit", "a", "B", "", 'é"\\😀'],
        Kind.LIST: [[], ["wood"], ["wood", "tape", "wood"], [""]],
    }
    CSV_FIELDS = ["a", "a", "b c", "", '""', '"x,y"', '"q""q"', "\\", " é ", "x" * 11]
    BROKEN_CSV_FIELDS = ['"open', 'in"side', '"a"b', "x,extra", "y" * 300]

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def write(self, source_dir: Path, sessions: int = 150) -> str:
        """Write a complete source dataset and return its path."""
        return write_source(
            source_dir,
            raw_players=self._with_copies(self._player() for _ in range(9)),
            raw_sessions=self._with_copies(
                self._session(self.DAYS) for _ in range(sessions)
            ),
            raw_game_events=self._with_copies(
                self._event(self.DAYS) for _ in range(900)
            ),
            player_deliveries=self._deliveries(20, lambda day_offsets: self._player()),
            session_deliveries=self._deliveries(70, self._session),
            event_deliveries=self._deliveries(250, self._event),
            csv_lines=self._csv_lines(),
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _with_copies(self, rows: Iterable[tuple]) -> list[tuple]:
        rows = [row for row in rows for _ in range(self._pick([1, 1, 1, 1, 2, 3]))]
        return self._random.sample(rows, len(rows))

    def _id(self, prefix: str, cardinality: int) -> str | None:
        return (
            None
            if self._chance(0.04)
            else f"{prefix}{self._random.randrange(cardinality)}"
        )

    def _moment(self, day_offsets: Sequence[int]) -> datetime:
        minutes = self._pick(self.MINUTES)
        seconds = self._pick(self.SECONDS)
        return datetime(2024, 2, 5) + timedelta(
            self._pick(day_offsets), seconds, minutes=minutes
        )

    def _time_text(self, timestamp: datetime) -> str | None:
        if self._chance(0.06):
            return self._pick(self.UNREADABLE + self.FAR_OFF)
        plain, iso = str(timestamp), timestamp.isoformat()
        return self._pick([plain] * 8 + [iso, f"{iso}Z", f" {plain}-05:00 "])

    def _platform(self) -> str | None:
        return self._pick(["pc", "pc", "pc", "ps5", "ps5", "PS5", "pc ", None])

    def _player(self) -> tuple:
        return (
            self._pick(self.PLAYERS[6:]),
            self._time_text(self._moment([0, 0, 1, 7, 30, 70])),
            self._pick(["US", "US", "us", "DE", "pl", "", None]),
            self._pick(["en", "en", "EN", "de", "БЕ", None]),
            self._pick(["easy", "easy", "Hard", "hard", "grounded", None]),
        )

    def _session(self, day_offsets: Sequence[int]) -> tuple:
        start = self._moment(day_offsets)
        end = start + timedelta(minutes=self._pick(self.LENGTHS))
        timestamps = self._time_text(start), self._time_text(end)
        return (
            self._id("s", 400),
            self._pick(self.PLAYERS),
            *timestamps,
            self._platform(),
        )

    def _event(self, day_offsets: Sequence[int]) -> tuple:
        name = self._pick([*EVENT_FIELDS, "enemy_killed", "player_died", "player_died"])
        return (
            self._id("e", 2500),
            self._time_text(self._moment(day_offsets)),
            self._pick([*self.PLAYERS, "stranger"]),
            self._pick([name] * 20 + [name.upper(), f"{name} ", "", None]),
            self._platform(),
            self._pick(["1.2.0", "1.9.0", "1.10.0", None]),
            self._payload(name),
        )

    def _payload(self, event_name: str) -> str | None:
        if self._chance(0.06):
            return self._pick([*self.NO_OBJECT, "{}"])
        fields = {
            field: self._pick(
                self.MISTYPED if self._chance(0.1) else self.VALUES[field_type]
            )
            for field, field_type in EVENT_FIELDS[event_name].items()
            if self._chance(0.95)
        }
        extra_fields = self._pick(
            [{}, {}, {}, {"hdr": True}, {"Score": 1}, {"position": {"score": 9}}]
        )
        return json.dumps(fields | extra_fields, ensure_ascii=self._chance(0.5))

    def _deliveries(self, count: int, make_row) -> list[tuple]:
        rows = []
        for delivery_id in self._random.sample(range(count), count):
            day = self._random.randrange(64, 71)
            loaded_at = datetime(2024, 2, 5, 0, 30) + timedelta(day)
            row = make_row([day - 1, day - 1, day - 2, day - 3, day - 5, day, 0, 62])
            if rows and self._chance(0.1):
                row = self._pick(rows)[2:]
            rows.append((delivery_id, loaded_at, *row))
        return rows

    def _csv_lines(self) -> list[tuple]:
        table_specs = [(table.name, len(table.columns)) for table in RAW_TABLES] + [
            ("raw_other", 3)
        ]
        lines = []
        for table_name, n_columns in table_specs:
            for line_no in range(1, 40):
                fields = [
                    self._pick(
                        self.BROKEN_CSV_FIELDS
                        if self._chance(0.05)
                        else self.CSV_FIELDS
                    )
                    for _ in range(n_columns)
                ]
                text = "" if self._chance(0.05) else ",".join(fields)
                text += self._pick(["", "", "", "\r", "\r\r"])
                lines.append(
                    (len(lines), f"{table_name} 1%+.csv", table_name, line_no, text)
                )
        return lines
