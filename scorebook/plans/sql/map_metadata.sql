-- needs: archived_profiles as profile_records, cleaned_profiles
SELECT row_id, clean.run_date, clean.player_id, clean.player_name, clean.team_name, clean."position", clean.height,
       clean.weight, clean.country, nullif(raw.birthdate, '') AS birthdate, nullif(raw.draft_year, '') AS draft_year,
       nullif(raw.draft_number, '') AS draft_number, clean.from_year, clean.to_year
FROM cleaned_profiles AS clean JOIN raw_metadata AS raw USING (row_id)
