"""Generate random low-cardinality raw tables with frequent ties, conflicts and nulls."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tallyhouse.sources.raw import RAW_TABLES

ROW_COUNTS = {
    "actor_films": 150,
    "games": 60,
    "game_details": 400,
    "teams": 12,
    "web_events": 1_500,
    "devices": 40,
}
NON_NULL_COLUMNS = {
    "actor_films": {"actorid", "filmid", "loaded_at"},
    "games": {"game_id", "game_date_est"},
    "game_details": {"game_id", "team_id", "player_id"},
    "teams": {"team_id"},
    "web_events": {"loaded_at"},
    "devices": {"device_id", "browser_type"},
}
TEXTS = ["", " ", "a", "A", "a ", "é", "G", "NWT", "1:30"]
# Timestamps every ten minutes around midnight, at the boundaries of and within the default date ranges.
TIMES = [
    datetime(2022, 12, 31) + timedelta(days=day, minutes=10 * step)
    for day in (-45, 0, 1, 4, 5, 17, 24, 31, 32, 39)
    for step in range(-12, 12)
]
COLUMN_VALUES = {
    "actorid": [f"a{number}" for number in range(25)],
    "filmid": [f"f{number}" for number in range(20)],
    "film_year": [1950, 1969, 1970, 1971, 2018, 2019, 2020, 2021, 2022],
    "rating": [5.0, 6.0, 6.9, 7.0, 7.1, 8.0, 9.0],
    "game_id": range(65),
    "game_date_est": [date(2020, 1, day) for day in range(1, 25)],
    "season": [2018, 2019, 2021, 2022],
    "player_id": range(-5, 45),
    "team_abbreviation": ["", "A", "a", "B"],
    "user_id": [*range(8, 30), 10**19, 10**19 + 1],
    "device_id": range(45),
    "url": ["/pricing", "/pricing?x", "/signup", "/welcome", "/Signup", ""],
    "event_time": TIMES,
    "loaded_at": [*TIMES[::9], *[datetime(2020, 12, 31, 23)] * 20],
}


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_value(table_name: str, field) -> object:
        if field.name not in NON_NULL_COLUMNS[table_name] and rng.random() < 0.1:
            return None
        default_values = (
            TEXTS if field.dataType.simpleString() == "string" else range(4)
        )
        return rng.choice(COLUMN_VALUES.get(field.name, default_values))

    tables = {
        table.name: [
            {field.name: generate_value(table.name, field) for field in table.schema}
            for _ in range(ROW_COUNTS[table.name])
        ]
        for table in RAW_TABLES
    }
    tables["games"] = [
        game | {"game_id": game_id} for game_id, game in enumerate(tables["games"])
    ]
    return tables
