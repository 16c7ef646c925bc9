SELECT player_name,
    (row_number() OVER (PARTITION BY player_name ORDER BY season))::INTEGER AS history_index,
    struct_pack(season, gp, pts, reb, ast) AS season_stats,
    season, gp, pts, reb, ast
FROM player_seasons
WHERE season BETWEEN 1996 AND 2022
