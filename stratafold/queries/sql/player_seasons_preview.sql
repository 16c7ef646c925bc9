SELECT * FROM player_seasons ORDER BY player_name, season LIMIT 100
