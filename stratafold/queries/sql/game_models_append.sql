WITH deliveries AS (
    SELECT *, CASE WHEN game_date_est > '2023-01-31' THEN 2
        WHEN game_date_est >= '2023-01-01' THEN 1 ELSE 0 END AS since
    FROM games
),
lines AS (
    SELECT d.*, coalesce(since, 0) AS since, g.game_id IS NOT NULL AS is_known
    FROM game_details d LEFT JOIN deliveries g ON d.game_id = g.game_id
),
facts AS (
    SELECT DISTINCT ON (game_id, team_id, player_id) * FROM lines ORDER BY ALL DESC NULLS LAST
),
appearances AS (
    SELECT DISTINCT ON (game_id, player_id) * FROM lines ORDER BY ALL DESC NULLS LAST
),
parts(content, since, key, points) AS (
    SELECT 'fact', since, [game_id, team_id, player_id], pts::BIGINT FROM facts WHERE is_known
    UNION ALL
    SELECT 'game', since, [game_id], list_sum([pts_home, pts_away]) FROM deliveries
    UNION ALL
    SELECT 'player', since, [player_id], pts FROM lines
    UNION ALL
    SELECT 'team', 0, [team_id], 0 FROM teams
    UNION ALL
    SELECT 'plays_in', since, [game_id, player_id], pts FROM appearances
    UNION ALL
    SELECT if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against'), a.since,
        [a.player_id, b.player_id], list_sum([a.pts, b.pts])
    FROM appearances a JOIN appearances b USING (game_id)
    WHERE a.player_name <> b.player_name AND a.player_id > b.player_id
),
grid AS (
    SELECT n::INTEGER AS delivery, unnest(['fact', 'game', 'player', 'team', 'plays_in',
        'shares_team', 'plays_against']) AS content
    FROM range(3) t(n)
)
SELECT delivery, grid.content, count(DISTINCT key) AS row_count,
    coalesce(sum(points), 0)::BIGINT AS points
FROM grid LEFT JOIN parts ON parts.content = grid.content AND since <= delivery
GROUP BY ALL
