"""Small raw tables of edge cases: nulls, duplicates, conflicts, gaps and boundary values.

All names and ids are synthetic, and the malformed strings are intentional.
"""

from __future__ import annotations

from datetime import date, datetime

from tests.support import jan_timestamp, make_hit

EARLY = datetime(2020, 6, 1)
LATE = datetime(2021, 1, 1)
# Two ids that overflow a long and are equal when cast to double.
BIG = 18_446_744_073_709_551_615
BIG_TWIN = 18_446_744_073_709_551_614


def make_credit(
    actorid, filmid, year, rating, actor="Ada", loaded_at=EARLY, **overrides
):
    attributes = {
        "actor": actor,
        "film": f"Film {filmid}",
        "film_year": year,
        "rating": rating,
    }
    return {
        "actorid": actorid,
        "filmid": filmid,
        "loaded_at": loaded_at,
        **attributes,
        **overrides,
    }


def make_game(game_id, day, season, home=1, visitor=2, score=(10, 7), home_team_wins=1):
    return {
        "game_id": game_id,
        "game_date_est": day,
        "season": season,
        "home_team_id": home,
        "visitor_team_id": visitor,
        "pts_home": score[0],
        "pts_away": score[1],
        "home_team_wins": home_team_wins,
    }


def make_box_score(game_id, team_id, player_id, pts, **overrides):
    defaults = {
        "team_abbreviation": f"T{team_id}",
        "player_name": f"Player {player_id}",
    }
    return (
        dict(game_id=game_id, team_id=team_id, player_id=player_id, pts=pts)
        | defaults
        | overrides
    )


ACTOR_FILMS = [
    make_credit("a", "f1", 1965, 9.0),
    make_credit("a", "f2", 1970, 7.0, actor="Zed"),
    make_credit("a", "f2", 1970, 7.0, actor="Zed"),
    make_credit("a", "f2", 1971, None, actor=None, loaded_at=LATE, votes=5),
    make_credit("a", "f3", 2021, 1.0, actor="Ada Ｚ", loaded_at=LATE),
    make_credit("a", "f4", 2021, 2.0, actor="Ada 𝒜", loaded_at=LATE, film=None),
    make_credit("A", "f2", 2019, 7.9),
    make_credit("A", "f5", 2020, 8.1),
    make_credit("A", "f6", 1999, 3.0, loaded_at=LATE),
    make_credit("a ", "f5", 2020, None, actor=None),
    make_credit("b", "f5", None, 5.0),
    make_credit("c", "f7", 2021, 6.0),
    make_credit("d", "f7", 2022, 6.5),
    make_credit("e", "f8", 1950, 6.5),
]

GAMES = [
    make_game(1, date(2018, 11, 1), 2018),
    make_game(2, date(2018, 11, 1), 2018, score=(3, 4), home_team_wins=-1),
    make_game(
        3,
        date(2019, 11, 5),
        2019,
        home=2,
        visitor=9,
        score=(1, 30),
        home_team_wins=None,
    ),
    make_game(4, date(2019, 11, 4), None, home=None),
    make_game(
        5, date(2022, 1, 1), 2021, home=3, visitor=1, score=(8, 9), home_team_wins=0
    ),
    make_game(6, date(2022, 1, 2), 2021, home=3, visitor=3),
    make_game(7, date(2022, 11, 2), 2022, score=(None, None), home_team_wins=None),
]

GAME_DETAILS = [
    make_box_score(1, 1, 1, 6, min_played="34:30", start_position="G", reb=2),
    make_box_score(1, 1, 1, 6, min_played="34:30", start_position="G", reb=2),
    make_box_score(1, 1, 2, 4, min_played=" 7.5:06 ", start_position="g"),
    make_box_score(1, 1, 2, 9, min_played=" 7.5:06 "),
    make_box_score(1, 2, 3, 7, min_played="12", start_position=""),
    make_box_score(1, 2, 4, None, comment_text="DNP and NWT", player_name="Player 3"),
    make_box_score(2, 1, 1, 0, min_played="12:"),
    make_box_score(2, 2, 1, 2, min_played="12\n"),
    make_box_score(2, 2, 3, None, comment_text="nwt DND", player_name=None),
    make_box_score(3, 9, 5, 30, min_played="١٢:٠٠", team_abbreviation=None),
    make_box_score(3, 9, 6, 0, min_played="", team_abbreviation=None),
    make_box_score(3, 2, 3, 1, min_played="1e1"),
    make_box_score(4, 1, 1, 5),
    make_box_score(5, 1, 1, 9, ast=3),
    make_box_score(5, 3, 7, 8, team_abbreviation="T1"),
    make_box_score(99, 3, 7, 1),
    make_box_score(99, 3, 8, 1),
    make_box_score(98, 3, 10, 1),
]

TEAMS = [
    {"team_id": 1, "abbreviation": "T1", "nickname": 'The "Ones"', "city": "Ålby"},
    {
        "team_id": 1,
        "abbreviation": "T1",
        "nickname": None,
        "city": "Zed",
        "yearfounded": 1950,
    },
    {"team_id": 2},
    {"team_id": 2},
    {"team_id": 3, "abbreviation": "T3", "arena": "back\\slash"},
]

WEB_EVENTS = [
    make_hit(BIG, datetime(2022, 10, 2, 2, 30)),
    make_hit(BIG, datetime(2022, 12, 30, 23, 59, 59, 999_999)),
    make_hit(BIG, datetime(2022, 12, 31)),
    make_hit(BIG, jan_timestamp(4, 9), url="/pricing"),
    make_hit(BIG, jan_timestamp(4, 9), url="/pricing"),
    make_hit(BIG, jan_timestamp(4, 9), url="/signup"),
    make_hit(BIG, jan_timestamp(4, 9, 30), url="/signup?plan=team?", device_id=2),
    make_hit(BIG, jan_timestamp(4, 10), url="/welcome", loaded_at=jan_timestamp(5, 11)),
    make_hit(
        BIG,
        jan_timestamp(4, 10, 30, 1),
        url="?",
        loaded_at=jan_timestamp(5, 11, 0, 1),
        device_id=None,
    ),
    make_hit(BIG, jan_timestamp(30, 23, 45), host="A.example"),
    make_hit(BIG, jan_timestamp(31, 0, 5), host=None, url=None, device_id=3),
    make_hit(BIG_TWIN, jan_timestamp(1, 0), host="", url="/welcome", device_id=3),
    make_hit(BIG_TWIN, jan_timestamp(1, 0, 1), host="", url="/pricing", device_id=404),
    make_hit(BIG_TWIN, datetime(2023, 2, 1), host="*", loaded_at=jan_timestamp(31)),
    make_hit(9, jan_timestamp(31), host="a.example ", device_id=404),
    make_hit(10, jan_timestamp(31), device_id=4),
    make_hit(
        11,
        datetime(2022, 12, 31, 8),
        device_id=None,
        host="late.example",
        loaded_at=jan_timestamp(9),
    ),
    make_hit(12, None, device_id=5),
    make_hit(12, None, device_id=5, loaded_at=jan_timestamp(30)),
    make_hit(None, jan_timestamp(4)),
    make_hit(None, jan_timestamp(4), loaded_at=jan_timestamp(29)),
    make_hit(None, jan_timestamp(20), host="anonymous.example"),
    make_hit(None, datetime(2023, 2, 2), host=None, device_id=None),
]

DEVICES = [
    {"device_id": 1, "browser_type": "Fern"},
    {"device_id": 1, "browser_type": "Fern"},
    {"device_id": 2, "browser_type": "fern"},
    {"device_id": 2, "browser_type": 'Moss "2.0"'},
    {"device_id": 3, "browser_type": ""},
    {"device_id": 4, "browser_type": "Fern"},
    {"device_id": BIG, "browser_type": "Unused"},
]

TABLES = {
    "actor_films": ACTOR_FILMS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "teams": TEAMS,
    "web_events": WEB_EVENTS,
    "devices": DEVICES,
}
