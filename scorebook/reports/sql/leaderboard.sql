-- needs: rate_values
SELECT metric AS criterion, player_id,
       (rank() OVER (PARTITION BY metric ORDER BY if(metric = 'tov_per_game', amount, -amount)))::INT AS place,
       player_name, team_abbreviation, amount AS metric_value
FROM rate_values QUALIFY place <= 10
