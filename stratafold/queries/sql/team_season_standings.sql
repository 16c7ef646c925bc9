WITH decided AS (
    SELECT * FROM games
    WHERE season IS NOT NULL AND home_team_id <> visitor_team_id AND home_team_wins IN (0, 1)
),
sides AS (
    SELECT season, home_team_id AS team_id, home_team_wins = 1 AS won, true AS at_home,
        pts_home::BIGINT - pts_away AS margin
    FROM decided
    UNION ALL
    SELECT season, visitor_team_id, home_team_wins = 0, false, pts_away::BIGINT - pts_home
    FROM decided
),
leagues AS (
    SELECT team_id, max(league_id) AS league_id FROM teams GROUP BY team_id
),
records AS (
    SELECT season, league_id, team_id,
        count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
        count(*) FILTER (won AND at_home) AS home_wins,
        count(*) FILTER (won) / count(*) AS win_share,
        coalesce(sum(margin), 0)::BIGINT AS point_margin
    FROM sides LEFT JOIN leagues USING (team_id)
    GROUP BY ALL
)
SELECT *,
    (rank() OVER (PARTITION BY league_id, season ORDER BY win_share DESC))::INTEGER AS league_rank
FROM records
