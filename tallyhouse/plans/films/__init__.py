"""Film credits: the cumulative actors table, its SCD2 history and career reports."""

from tallyhouse.plans.films.actors import (
    actor_activity_calendar,
    actors_cumulative_backfill,
    actors_cumulative_year_step,
)
from tallyhouse.plans.films.careers import (
    actor_career_summary,
    actor_class_transitions,
    actor_class_yearly_trend,
)
from tallyhouse.plans.films.close import actors_yearly_close
from tallyhouse.plans.films.credits import actor_films_upsert, costar_edges
from tallyhouse.plans.films.history import (
    actor_change_streaks,
    actors_history_backfill,
    actors_history_change_feed,
    actors_history_increment,
    actors_history_restatement,
    credits_point_in_time,
)

__all__ = [
    "actor_activity_calendar",
    "actor_career_summary",
    "actor_change_streaks",
    "actor_class_transitions",
    "actor_class_yearly_trend",
    "actor_films_upsert",
    "actors_cumulative_backfill",
    "actors_cumulative_year_step",
    "actors_history_backfill",
    "actors_history_change_feed",
    "actors_history_increment",
    "actors_history_restatement",
    "actors_yearly_close",
    "costar_edges",
    "credits_point_in_time",
]
