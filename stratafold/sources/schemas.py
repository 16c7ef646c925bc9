"""Raw table schemas, as ordered mappings of column name to SQL type."""

from collections.abc import Mapping

# Per-player measure columns in a box score.
BOX_SCORE_MEASURES = (
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "turnovers",
    "pf",
    "pts",
    "plus_minus",
)

_SEASON_SCHEMA = {
    "player_name": "string",
    "height": "string",
    "college": "string",
    "country": "string",
    "draft_year": "string",
    "draft_round": "string",
    "draft_number": "string",
    "season": "int",
    "gp": "int",
    "pts": "float",
    "reb": "float",
    "ast": "float",
}

SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "player_seasons": _SEASON_SCHEMA,
    "player_season_corrections": {
        "correction_id": "bigint",
        **_SEASON_SCHEMA,
        "received_on": "date",
    },
    "actor_films": {
        "actor": "string",
        "film_year": "int",
        "film": "string",
        "votes": "int",
        "rating": "float",
        "filmid": "string",
        "received_on": "date",
    },
    "teams": {
        "team_id": "bigint",
        "league_id": "bigint",
        "min_year": "int",
        "max_year": "int",
        "abbreviation": "string",
        "nickname": "string",
        "yearfounded": "int",
        "city": "string",
        "arena": "string",
        "arena_capacity": "int",
        "owner_name": "string",
        "general_manager": "string",
        "head_coach": "string",
        "affiliate": "string",
    },
    "games": {
        "game_id": "bigint",
        "game_date_est": "date",
        "season": "int",
        "home_team_id": "bigint",
        "visitor_team_id": "bigint",
        "pts_home": "int",
        "pts_away": "int",
        "home_team_wins": "int",
    },
    "game_details": {
        "game_id": "bigint",
        "team_id": "bigint",
        "team_abbreviation": "string",
        "player_id": "bigint",
        "player_name": "string",
        "start_position": "string",
        "comment_text": "string",
        "min_played": "string",
        **dict.fromkeys(BOX_SCORE_MEASURES, "int"),
    },
    "web_events": {
        "user_id": "bigint",
        "device_id": "bigint",
        "host": "string",
        "url": "string",
        "event_time": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "devices": {"device_id": "bigint", "browser_type": "string"},
    "team_lines": {"line_id": "bigint", "raw_line": "string"},
    "event_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
