-- needs: archived_profiles as profile_records, cleaned_profiles
SELECT raw.run_date, row_id, if(clean.player_id IS NULL, 'null_player_id', 'repeated_player_id') AS reason,
       raw.player_id, raw.player_name
FROM cleaned_profiles AS clean JOIN raw_metadata AS raw USING (row_id)
QUALIFY clean.player_id IS NULL OR row_id < max(row_id) OVER (PARTITION BY raw.run_date, clean.player_id)
