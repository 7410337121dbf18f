"""The fact table definition and the transformations from raw box scores to facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyhouse.functions.text import clock_minutes, contains_code
from tallyhouse.operators.facts import build_fact, keep_max_row_per_key
from tallyhouse.sources.raw import GAME_DETAILS, GAMES
from tallyhouse.sources.tables import TableSpec

# A player listed under both teams in a game has two fact rows but only one appearance.
FACT_GRAIN = ("game_id", "team_id", "player_id")
APPEARANCE_GRAIN = ("game_id", "player_id")

# Codes in a box score's comment that give the reason for a player's absence.
ABSENCE_CODES = {"did_not_play": "DNP", "did_not_dress": "DND", "not_with_team": "NWT"}

GAME_FACTS = TableSpec(
    "fct_game_details",
    """dim_game_id bigint, dim_game_date date, dim_season int, dim_team_id bigint,
    dim_player_id bigint, dim_player_name string, dim_start_position string,
    dim_is_playing_at_home boolean, dim_did_not_play boolean, dim_did_not_dress boolean,
    dim_not_with_team boolean, m_minutes double, m_fgm int, m_fga int, m_fg3m int, m_fg3a int,
    m_oreb int, m_dreb int, m_reb int, m_ast int, m_stl int, m_blk int, turnovers int, m_pf int,
    m_pts int, m_plus_minus int""",
    key=("dim_game_id", "dim_team_id", "dim_player_id"),
    partition="dim_season",
    required=("dim_game_date",),
)


def fact_columns() -> dict[str, Column]:
    """Map each fact column to its expression over box scores joined to games."""
    derived = {
        "dim_game_date": col("game_date_est"),
        "dim_is_playing_at_home": col("team_id") == col("home_team_id"),
        "m_minutes": clock_minutes(col("min_played")),
    }
    for reason, code in ABSENCE_CODES.items():
        derived[f"dim_{reason}"] = contains_code(col("comment_text"), code)
    passthrough = {
        name: col(name.removeprefix("dim_").removeprefix("m_"))
        for name in GAME_FACTS.schema.names
    }
    return passthrough | derived


def game_facts(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Build one fact row per game, team and player for known games, optionally for one season."""
    box_scores = GAME_DETAILS.read(spark, data_dir)
    games = GAMES.read(spark, data_dir)
    if season is not None:
        games = games.filter(col("season") == season)
        box_scores = box_scores.filter(game_id_range_filter(games))
    return build_fact(
        box_scores, games, "game_id", FACT_GRAIN, fact_columns(), sifted=True
    )


def game_id_range_filter(games: DataFrame) -> Column:
    """Return a ``game_id`` range predicate to push down to the box score scan.

    IDs mostly increase over time, so the range excludes most other games.
    """
    min_id, max_id = games.agg(F.min("game_id"), F.max("game_id")).first()
    return col("game_id").between(min_id, max_id)


def read_deduplicated_box_scores(
    spark: SparkSession,
    data_dir: str,
    grain: Sequence[str],
    *columns: str,
    sifted: bool = False,
) -> DataFrame:
    """Read ``grain`` and ``columns`` from the box scores, keeping the maximum row per ``grain``.

    Rows are compared in column order, so columns after the last requested one cannot affect the
    result and are pruned from the scan.
    """
    box_scores = GAME_DETAILS.read(spark, data_dir)
    output_columns = [*grain, *columns]
    comparison_columns = box_scores.columns[
        : max(map(box_scores.columns.index, output_columns)) + 1
    ]
    return keep_max_row_per_key(
        box_scores.selectExpr(*comparison_columns), grain, sifted=sifted
    ).select(*output_columns)


def read_box_scores_with_dates(
    spark: SparkSession, data_dir: str, grain: Sequence[str], *columns: str
) -> DataFrame:
    """Read deduplicated box scores for known games, adding ``game_date`` and ``season``."""
    games = GAMES.read(spark, data_dir).select(
        "game_id", col("game_date_est").alias("game_date"), "season"
    )
    return read_deduplicated_box_scores(spark, data_dir, grain, *columns).join(
        games, "game_id"
    )


def home_team_won() -> Column:
    """Return whether the recorded result is a home win, regardless of the points.

    Any ``home_team_wins`` value other than 1, including null, counts as a visitor win.
    """
    return col("home_team_wins").eqNullSafe(1)


def read_played_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the games whose season, team IDs and scores are all non-null."""
    required_columns = [
        "season",
        "home_team_id",
        "visitor_team_id",
        "pts_home",
        "pts_away",
    ]
    return GAMES.read(spark, data_dir).dropna(subset=required_columns)


def to_team_results(games: DataFrame) -> DataFrame:
    """Unpivot each game into two rows, one for the home team and one for the visitor."""

    def build_team_result(
        team_col: str,
        opponent_col: str,
        scored_col: str,
        conceded_col: str,
        at_home: bool,
    ) -> Column:
        return struct(
            col(team_col).alias("team_id"),
            col(opponent_col).alias("opponent_id"),
            col(scored_col).cast("long").alias("scored"),
            col(conceded_col).cast("long").alias("conceded"),
            lit(at_home).alias("at_home"),
            (home_team_won() == at_home).alias("won"),
        )

    home = build_team_result(
        "home_team_id", "visitor_team_id", "pts_home", "pts_away", at_home=True
    )
    away = build_team_result(
        "visitor_team_id", "home_team_id", "pts_away", "pts_home", at_home=False
    )
    return games.select("game_id", "game_date_est", "season", inline(array(home, away)))
