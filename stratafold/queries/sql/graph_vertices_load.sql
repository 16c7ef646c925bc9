SELECT game_id::VARCHAR AS identifier, 'game' AS type, pts_home, pts_away,
    if(home_team_wins = 1, home_team_id, visitor_team_id) AS winning_team
FROM games
UNION ALL BY NAME
SELECT player_id::VARCHAR AS identifier, 'player' AS type, max(player_name) AS player_name,
    count(*) AS number_of_games, sum(pts)::BIGINT AS total_points,
    list_sort(list(DISTINCT team_id)) AS teams
FROM game_details
GROUP BY player_id
UNION ALL BY NAME (
    SELECT DISTINCT ON (identifier) team_id::VARCHAR AS identifier, 'team' AS type,
        abbreviation, nickname, city, arena, yearfounded
    FROM teams
    ORDER BY ALL DESC NULLS LAST
)
