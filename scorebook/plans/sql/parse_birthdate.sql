-- needs: archived_profiles as profile_records, cleaned_profiles
SELECT row_id, raw.birthdate AS raw_birthdate, clean.birthdate
FROM cleaned_profiles AS clean JOIN raw_metadata AS raw USING (row_id)
