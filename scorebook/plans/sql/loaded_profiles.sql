-- The row that each profile load writes for each player.
-- needs: archived_profiles as profile_records, cleaned_profiles
SELECT * EXCLUDE (row_id, run_date) FROM cleaned_profiles WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, player_id ORDER BY row_id DESC) = 1
