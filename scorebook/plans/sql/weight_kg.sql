-- needs: archived_profiles as profile_records, cleaned_profiles
SELECT row_id, raw.weight AS raw_weight, weight_kg FROM cleaned_profiles JOIN raw_metadata AS raw USING (row_id)
