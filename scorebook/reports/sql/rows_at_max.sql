-- needs: rate_values
SELECT metric, player_id, player_name, amount AS max_value FROM rate_values
QUALIFY amount = max(amount) OVER (PARTITION BY metric)
