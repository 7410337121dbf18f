"""Audits of the raw tables for primary key, domain and foreign key violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.names import union_all
from tallyhouse.functions.text import format_composite_key
from tallyhouse.operators.quality import (
    find_domain_violations,
    find_key_violations,
    find_orphan_keys,
)
from tallyhouse.plans.games.model import FACT_GRAIN, GAME_FACTS
from tallyhouse.sources.raw import (
    ACTOR_FILMS,
    DEVICES,
    GAME_DETAILS,
    GAMES,
    TEAMS,
    WEB_EVENTS,
)

TABLE_KEYS = {
    ACTOR_FILMS: ("actorid", "filmid"),
    GAMES: ("game_date_est", "home_team_id"),
    GAME_DETAILS: FACT_GRAIN,
    TEAMS: ("team_id",),
    DEVICES: ("device_id",),
}
# Facts should also be unique per day: no player should appear twice for a team on the same date.
DAILY_FACT_KEY = ("game_date_est", "team_id", "player_id")

DOMAINS = {
    GAME_DETAILS: {"start_position": ("G", "F", "C")},
    GAMES: {"home_team_wins": (0, 1)},
}
REQUIRED_COLUMNS = {
    ACTOR_FILMS: ("film_year",),
    GAMES: ("season", "home_team_id", "visitor_team_id", "home_team_wins"),
    GAME_DETAILS: ("player_name",),
    WEB_EVENTS: ("host", "event_time"),
}

# Each entry is (table, column, referenced table, referenced column).
FOREIGN_KEYS = (
    (GAME_DETAILS, "game_id", GAMES, "game_id"),
    (GAME_DETAILS, "team_id", TEAMS, "team_id"),
    (GAMES, "home_team_id", TEAMS, "team_id"),
    (GAMES, "visitor_team_id", TEAMS, "team_id"),
    (WEB_EVENTS, "device_id", DEVICES, "device_id"),
)


def source_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key values that are duplicated or contain a null."""
    checks = {
        table.name: (table.read(spark, data_dir), key)
        for table, key in TABLE_KEYS.items()
    }
    fact_keys = GAME_DETAILS.read(spark, data_dir).select(*FACT_GRAIN).distinct()
    checks[GAME_FACTS.name] = (
        fact_keys.join(GAMES.read(spark, data_dir), "game_id"),
        DAILY_FACT_KEY,
    )
    return union_all(
        find_key_violations(df, key).select(
            lit(name).alias("check_name"),
            format_composite_key(key).alias("key_value"),
            "row_count",
            "has_null",
        )
        for name, (df, key) in checks.items()
    )


def source_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside their allowed set and nulls in required columns."""
    return union_all(
        find_domain_violations(
            table.read(spark, data_dir),
            DOMAINS.get(table),
            REQUIRED_COLUMNS.get(table, ()),
        ).select(lit(table.name).alias("table_name"), "*")
        for table in {**DOMAINS, **REQUIRED_COLUMNS}
    )


def source_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys and count the rows that inner joins would silently drop."""
    return union_all(
        find_orphan_keys(
            table.read(spark, data_dir), column, target.read(spark, data_dir), key
        ).select(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).cast("string").alias("missing_id"),
            "row_count",
        )
        for table, column, target, key in FOREIGN_KEYS
    )
