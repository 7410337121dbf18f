"""Box scores: the player-game fact table, a star schema, and reports on players and teams."""

from tallyhouse.plans.games.facts import (
    box_score_reconciliation,
    game_details_dedupe,
    game_fact_load,
    game_fact_rollup,
    player_absence_rate,
)
from tallyhouse.plans.games.outcomes import game_outcome_model
from tallyhouse.plans.games.players import (
    player_history_increment,
    player_rolling_form,
    player_season_over_season,
    player_team_history,
    players_cumulative_seasons,
)
from tallyhouse.plans.games.star import game_star_schema_load
from tallyhouse.plans.games.teams import (
    team_result_streaks,
    team_season_standings,
    team_strength_ratings,
)

__all__ = [
    "box_score_reconciliation",
    "game_details_dedupe",
    "game_fact_load",
    "game_fact_rollup",
    "game_outcome_model",
    "game_star_schema_load",
    "player_absence_rate",
    "player_history_increment",
    "player_rolling_form",
    "player_season_over_season",
    "player_team_history",
    "players_cumulative_seasons",
    "team_result_streaks",
    "team_season_standings",
    "team_strength_ratings",
]
