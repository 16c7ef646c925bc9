"""Generators for small synthetic source tables that cover edge cases.

Values are sampled from short lists, so nulls, ties, duplicate keys, boundary scores and unmatched
IDs are all common. The data satisfies only the constraints that the real tables guarantee.
"""

from datetime import date, datetime, timedelta
from random import Random

from stratafold.sources.schemas import BOX_SCORE_MEASURES

# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "null",
    "NA",
    'say "x", \\ y',
    "é",
    "～",
    "\U0001f3c0",
]
NAMES = [text for text in TEXTS if text is not None] + [f"name {n}" for n in range(14)]
COMMENTS = [
    None,
    None,
    "",
    "DNP - rest",
    "dnp",
    "NWT",
    'DND, "sore"\r\nNWT\\',
    " x\n",
    "\r",
]
MINUTES_PLAYED_VALUES = [
    None,
    "",
    "12:30",
    "34",
    "34.000000:07",
    "0:59.5",
    "1:02:03",
    "12:",
    "n/a",
    "7\n",
    "٣",
]
MAX_BIGINT = 2**63 - 1
HIT_HEADER = "user_id,device_id,host,url,event_time"


def generate_edge_case_tables(seed=7):
    """Return a mapping from table name to a list of row dicts."""
    rng = Random(seed)
    return {
        "player_seasons": _generate_player_seasons(rng),
        "actor_films": _with_duplicates(rng, _generate_actor_films(rng)),
        "teams": _with_duplicates(rng, _generate_teams(rng)),
        "games": _generate_games(rng),
        "game_details": _with_duplicates(rng, _generate_game_details(rng)),
        "web_events": _with_duplicates(rng, _generate_web_events(rng)),
        "devices": _rows(
            rng, 14, device_id=[None, *range(1, 7), MAX_BIGINT], browser_type=TEXTS
        ),
        "team_lines": _generate_csv_lines(
            rng, '1,2,1990,2020,AB,"O""s",1990,"A, b",,9,é,m,c,'
        ),
        "event_lines": _generate_csv_lines(
            rng, f'{MAX_BIGINT},,h,"/a,b",2023-01-05 17:04:09.25', HIT_HEADER
        ),
        "player_season_corrections": _generate_corrections(rng),
    }


def _rows(rng, count, **choices):
    return [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(count)
    ]


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_player_seasons(rng):
    attributes = (
        "height",
        "college",
        "country",
        "draft_year",
        "draft_round",
        "draft_number",
    )
    rows = _rows(
        rng,
        130,
        player_name=NAMES,
        season=[1994, 1995, 1996, 1997, 2003, 2010, 2011, *range(2019, 2024)],
        gp=[None, 0, 82],
        pts=[None, 0, 10, 10.1, 15, 15.1, 20, 20.1, 33.3],
        reb=[None, 1.5],
        ast=[None, 0.1],
        **dict.fromkeys(attributes[:3], [None, "", "6-9", "6-9", "6-9"]),
        **dict.fromkeys(attributes[3:], TEXTS),
    )
    rows += [
        {"player_name": "only early", "season": 1990, "pts": 30},
        {"player_name": "only late", "season": 2023, "pts": 30, "college": "x"},
        {"player_name": "newcomer", "season": 2022},
    ]
    return list({(row["player_name"], row["season"]): row for row in rows}.values())


def _generate_corrections(rng):
    rows = rng.sample(_generate_player_seasons(rng), 12)
    rows += [{**row, "pts": rng.choice([None, -0.0, 20.1])} for row in rows[:8] * 2]
    rows += [
        {"player_name": "unheard of", "season": 2010},
        {"season": 2010},
        {"player_name": "a"},
    ]
    received_dates = [None, date(2023, 1, 1), date(2023, 1, 2)]
    return [
        {
            **row,
            "correction_id": correction_id,
            "received_on": rng.choice(received_dates),
        }
        for correction_id, row in zip(rng.sample(range(99), len(rows)), rows)
    ]


def _generate_actor_films(rng):
    rows = _rows(
        rng,
        150,
        actor=NAMES + ["busy"] * 12,
        film_year=[None, 1968, 1969, 1970, 1971, 1990, 2018, 2019, 2020, 2021, 2022],
        film=TEXTS,
        votes=[None, -5, 0, 10, 10, 2**31 - 1],
        rating=[None, 5, 6, 6.1, 7, 7.9, 8, 8.1, 9],
        filmid=[None, "", *(f"f{n}" for n in range(70))],
        received_on=[None, date(1970, 12, 31), date(2020, 1, 1), date(2023, 5, 5)],
    )
    return rows + [
        {"actor": "undated", "filmid": "alone"},
        {"actor": "only early", "film_year": 1960, "rating": 9},
        {"actor": "only late", "film_year": 2022, "rating": 9},
        {"actor": "newcomer", "film_year": 2021, "received_on": date(2022, 1, 1)},
    ]


def _generate_teams(rng):
    text_choices = dict.fromkeys(("abbreviation", "nickname", "city", "arena"), TEXTS)
    id_choices = {
        "team_id": [1, 2, 3, 4, 9, MAX_BIGINT],
        "league_id": [None, None, 0, 1],
    }
    return _rows(rng, 11, **id_choices, **text_choices, yearfounded=[None, 1950])


def _generate_games(rng):
    game_dates = [None, *(date(2022, 12, 1) + timedelta(days=9 * n) for n in range(25))]
    rows = _rows(
        rng,
        45,
        game_date_est=game_dates,
        season=[None, 1995, 2020, 2021, 2021, 2022, 2022, 2022, 2023],
        home_team_id=[None, 1, 1, 2, 2, 3, 4, 5],
        visitor_team_id=[None, 1, 2, 3, 3, 4, 5, MAX_BIGINT],
        pts_home=[None, 10, 11, 21],
        pts_away=[None, 0, 10, 11],
        home_team_wins=[None, 0, 0, 0, 1, 1, 1, 2],
    )
    return [{**row, "game_id": game_id} for game_id, row in enumerate(rows)]


def _generate_game_details(rng):
    rows = _rows(
        rng,
        260,
        game_id=[*range(4, 50), MAX_BIGINT],
        team_id=[1, 2, 3, 5, MAX_BIGINT],
        team_abbreviation=[None, "", "AAA", "AAA", "aaa"],
        player_id=[-3, 0, *range(5, 30), MAX_BIGINT, *[7] * 14],
        player_name=[None, *NAMES[:8], "only early"],
        start_position=[None, "", "G"],
        comment_text=COMMENTS,
        min_played=MINUTES_PLAYED_VALUES,
        **dict.fromkeys(BOX_SCORE_MEASURES, [None, 0, 9, 10, 11, 100]),
    )
    corrections = [
        {**row, "pts": rng.choice([None, 12])} for row in rng.sample(rows, 30)
    ]
    return [*rows, *corrections, {"game_id": 99, "team_id": 1, "player_id": 99}]


def _generate_web_events(rng):
    days = [datetime(2022, 9, 30), datetime(2022, 11, 6), datetime(2022, 12, 31)]
    days += [datetime(2023, 1, day) for day in (1, 2, 10, 17, 18, 24, 25, 30, 31)]
    days += [datetime(2023, 2, 1)]
    time_offsets = [timedelta(minutes=n) for n in (0, 30, 60, 89, 1410)]
    time_offsets += [
        timedelta(minutes=90, microseconds=1),
        timedelta(days=1, microseconds=-1),
    ]
    rows = _rows(
        rng,
        330,
        user_id=[None, -1, 0, *range(1, 20), MAX_BIGINT - 1, MAX_BIGINT, *[5] * 12],
        device_id=[None, *range(1, 10), MAX_BIGINT - 1, MAX_BIGINT],
        host=[
            None,
            "",
            "a.example",
            "a.example",
            "A.EXAMPLE",
            *(f"{n}.example" for n in range(6)),
        ],
        url=[None, "", "/", "/a,b"],
        event_time=[None] * 4
        + [day + offset for day in days for offset in time_offsets],
    )
    for row in rows:
        delay_hours = rng.choice([None, -30, 0, 0, 0, 0, 1, 24, 900])
        if delay_hours is not None and row["event_time"] is not None:
            row["received_at"] = row["event_time"] + timedelta(hours=delay_hours)
    return [*rows, {"host": "guests.example", "event_time": datetime(2023, 2, 9)}]


def _generate_csv_lines(rng, valid_line, *extra_lines):
    """Generate variants of a valid CSV line, most with one character replaced, dropped or added."""
    lines = [valid_line, valid_line, None, "", *extra_lines, *extra_lines]
    for index in range(len(valid_line)):
        replacement = rng.choice(["", '"', ",", " ", "9", "00"])
        lines.append(valid_line[:index] + replacement + valid_line[index + 1 :])
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(["a.csv", "b.csv"]),
            "raw_line": line,
        }
        for line_id, line in enumerate(lines)
    ]
