"""The six raw tables and their declared schemas. Each is stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BYTES_PER_BATCH = 16 << 30


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a raw table or has a different type."""


@dataclass(frozen=True)
class RawTable:
    """A raw input table. It may contain duplicate rows and keys, and most columns are nullable."""

    name: str
    columns: str

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.file_name}")

    def stream(
        self, spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Read existing and new files as a stream. Each micro-batch has at least one file."""
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # Use a glob, which can also match a single file. A plain path would have to be a directory.
        return reader.parquet(
            f"{data_dir}/{{{self.file_name}}}", recursiveFileLookup=True
        )

    def check(self, spark: SparkSession, data_dir: str) -> None:
        """Validate the stored schema, since a missing column would otherwise be read as null."""
        actual_types = dict(spark.read.parquet(f"{data_dir}/{self.file_name}").dtypes)
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {expected}"
            for name, expected in expected_types.items()
            if actual_types.get(name) != expected
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")


ACTOR_FILMS = RawTable(
    "actor_films",
    """actor string, actorid string, film string, film_year int, votes int, rating float,
    filmid string, loaded_at timestamp_ntz""",
)
GAMES = RawTable(
    "games",
    """game_id bigint, game_date_est date, season int, home_team_id bigint,
    visitor_team_id bigint, pts_home int, pts_away int, home_team_wins int""",
)
GAME_DETAILS = RawTable(
    "game_details",
    """game_id bigint, team_id bigint, team_abbreviation string, player_id bigint,
    player_name string, start_position string, comment_text string, min_played string,
    fgm int, fga int, fg3m int, fg3a int, ftm int, fta int, oreb int, dreb int, reb int,
    ast int, stl int, blk int, turnovers int, pf int, pts int, plus_minus int""",
)
TEAMS = RawTable(
    "teams",
    """team_id bigint, abbreviation string, nickname string, city string, arena string,
    yearfounded int""",
)
WEB_EVENTS = RawTable(
    "web_events",
    """user_id decimal(38,0), device_id decimal(38,0), host string, event_time timestamp_ntz,
    url string, loaded_at timestamp_ntz""",
)
DEVICES = RawTable("devices", "device_id decimal(38,0), browser_type string")

RAW_TABLES = (ACTOR_FILMS, GAMES, GAME_DETAILS, TEAMS, WEB_EVENTS, DEVICES)
