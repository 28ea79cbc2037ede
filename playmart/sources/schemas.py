"""Raw table schemas. The tables are loaded from CSV, so every column is a string."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

DELIVERY_COLUMNS = ("delivery_id", "loaded_at")


@dataclass(frozen=True, eq=False)
class RawTable:
    """Definition of a raw table and its incremental ``deliveries`` table.

    ``widths`` maps each column, in order, to its maximum length in characters, or None if
    unbounded. The first column is the primary key, which is not enforced. The columns in ``times``
    are expected to contain timestamp strings.
    """

    name: str
    deliveries: str
    widths: Mapping[str, int | None]
    times: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return list(self.widths)

    @property
    def id_column(self) -> str:
        """The primary key column, expected to be unique and non-null."""
        return self.columns[0]

    @property
    def schema(self) -> str:
        """The schema of the raw table, as DDL."""
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def delivery_schema(self) -> str:
        """The deliveries table schema: load metadata columns followed by the raw columns."""
        return f"delivery_id bigint, loaded_at timestamp_ntz, {self.schema}"


RAW_PLAYERS = RawTable(
    "raw_players",
    "player_deliveries",
    {
        "player_id": 255,
        "first_seen_at": None,
        "country": 10,
        "language": 10,
        "difficulty_selected": 20,
    },
    times=("first_seen_at",),
)
RAW_SESSIONS = RawTable(
    "raw_sessions",
    "session_deliveries",
    {
        "session_id": 255,
        "player_id": 255,
        "session_start": None,
        "session_end": None,
        "platform": 10,
    },
    times=("session_start", "session_end"),
)
RAW_EVENTS = RawTable(
    "raw_game_events",
    "event_deliveries",
    {
        "event_id": 255,
        "event_time": None,
        "player_id": 255,
        "event_name": 100,
        "platform": 10,
        "game_version": 20,
        "properties": None,
    },
    times=("event_time",),
)
RAW_TABLES = (RAW_PLAYERS, RAW_SESSIONS, RAW_EVENTS)

CSV_ARCHIVE = "csv_lines"
REJECTED_LINES = "rejected_lines"
LOADED_FILES = "loaded_files"

_FILE_KEYS_DDL = "source_table string, file_name string"
SCHEMAS = {
    **{table.name: table.schema for table in RAW_TABLES},
    **{table.deliveries: table.delivery_schema for table in RAW_TABLES},
    CSV_ARCHIVE: f"line_id bigint, {_FILE_KEYS_DDL}, line_no int, line string",
    REJECTED_LINES: f"{_FILE_KEYS_DDL}, line_no bigint, reason string, line string",
    LOADED_FILES: f"{_FILE_KEYS_DDL}, lines bigint, records bigint",
}
