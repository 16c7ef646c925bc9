WITH lines AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) *
    FROM game_details
    ORDER BY ALL DESC NULLS LAST
),
facts AS (
    SELECT *, if(regexp_full_match(min_played, '\d+(\.\d+)?(:\d+(\.\d+)?)?'),
        string_split(min_played || ':0', ':'), NULL)::DOUBLE[] AS clock
    FROM lines JOIN games USING (game_id)
)
SELECT game_id AS dim_game_id, game_date_est AS dim_game_date, season AS dim_season,
    team_id AS dim_team_id, player_id AS dim_player_id, player_name AS dim_player_name,
    start_position AS dim_start_position, team_id = home_team_id AS dim_is_playing_at_home,
    (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_play,
    (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dress,
    (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team,
    clock[1] + clock[2] / 60 AS m_minutes, clock[1] + clock[2] AS m_minutes_literal,
    fgm AS m_fgm, fga AS m_fga, fg3m AS m_fg3m, fg3a AS m_fg3a, ftm AS m_ftm, fta AS m_fta,
    oreb AS m_oreb, dreb AS m_dreb, reb AS m_reb, ast AS m_ast, stl AS m_stl, blk AS m_blk,
    turnovers AS m_turnovers, pf AS m_pf, pts AS m_pts, plus_minus AS m_plus_minus
FROM facts
