-- needs: archived_profiles as profile_records, cleaned_profiles
SELECT row_id, raw.height AS raw_height, height_cm FROM cleaned_profiles JOIN raw_metadata AS raw USING (row_id)
