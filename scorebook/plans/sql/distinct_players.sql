-- needs: march_lines
SELECT DISTINCT player_id FROM march_lines
