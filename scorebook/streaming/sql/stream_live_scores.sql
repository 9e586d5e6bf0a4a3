-- needs: play_margins
WITH leads AS (
    SELECT *, lag(nullif(sign(margin), 0) IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY play_number) AS led
    FROM play_margins
)
SELECT game_id, count(*) AS play_count, arg_max(period, play_number) AS period,
       sum(home)::BIGINT AS home_pts, sum(away)::BIGINT AS away_pts,
       greatest(max(margin), 0) AS max_home_lead, greatest(-min(margin), 0) AS max_away_lead,
       count(*) FILTER (sign(margin) = -led) AS lead_changes
FROM leads GROUP BY game_id
