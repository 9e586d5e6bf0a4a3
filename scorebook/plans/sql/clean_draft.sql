-- needs: archived_profiles as profile_records, cleaned_profiles
SELECT row_id, raw.draft_year AS raw_draft_year, raw.draft_number AS raw_draft_number,
       clean.draft_year, clean.draft_number
FROM cleaned_profiles AS clean JOIN raw_metadata AS raw USING (row_id)
