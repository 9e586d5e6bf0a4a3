-- needs: weekly_run_extracts as profile_records, cleaned_profiles
SELECT * EXCLUDE (row_id, run_date) FROM cleaned_profiles WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY run_date DESC, row_id DESC) = 1
