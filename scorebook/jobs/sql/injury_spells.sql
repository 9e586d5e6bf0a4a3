-- needs: current_lines
WITH kept AS (
    SELECT *, lower(trim(status, ' ')) = 'available' AS fit FROM (SELECT DISTINCT * FROM injury_reports)
    WHERE lower(trim(status, ' ')) IN ('out', 'doubtful', 'questionable', 'probable', 'available')
), closed AS (
    SELECT *, row_number() OVER onwards AS place,
           first_value(if(fit, {id: report_id, day: reported_at::DATE}, NULL) IGNORE NULLS) OVER onwards AS all_clear
    FROM kept
    WINDOW onwards AS (
        PARTITION BY player_id ORDER BY reported_at, report_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
), spells AS (
    SELECT arg_min(report_id, place) AS first_report_id, player_id, arg_min_null(team_id, place) AS team_id,
           arg_min_null(injury, place) AS injury, min(reported_at)::DATE AS start_date, all_clear.day AS end_date,
           count(*) AS report_count, (all_clear.day - arg_min(expected_return, place))::INT AS days_overdue
    FROM closed WHERE NOT fit GROUP BY player_id, all_clear
), missed AS (
    SELECT first_report_id, count(*) AS games_missed
    FROM spells
    JOIN (SELECT *, unnest(list_distinct([home_team_id, away_team_id])) AS team_id FROM games) USING (team_id)
    ANTI JOIN (SELECT game_id, player_id FROM current_lines) USING (game_id, player_id)
    WHERE home_pts IS NOT NULL AND away_pts IS NOT NULL AND game_date >= start_date
      AND (end_date IS NULL OR game_date < end_date)
    GROUP BY first_report_id
)
SELECT spells.*, coalesce(games_missed, 0) AS games_missed FROM spells LEFT JOIN missed USING (first_report_id)
