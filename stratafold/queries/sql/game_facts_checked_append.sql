WITH candidates AS (
    SELECT game_date_est, team_id, player_id, count(DISTINCT game_id) AS copies
    FROM game_details JOIN games USING (game_id)
    GROUP BY ALL
),
batches AS (
    SELECT date_trunc('month', game_date_est)::DATE AS batch_month,
        sum(copies)::BIGINT AS offered_rows,
        sum(if(game_date_est IS NULL, copies, 0))::BIGINT AS null_key_rows,
        count(game_date_est) FILTER (copies > 1) AS repeated_keys
    FROM candidates
    GROUP BY ALL
)
SELECT *, null_key_rows = 0 AND repeated_keys = 0 AS accepted,
    if(accepted, offered_rows, 0) AS stored_rows
FROM batches
