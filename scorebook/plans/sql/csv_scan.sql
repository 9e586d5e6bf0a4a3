-- needs: uploaded_profiles
SELECT * EXCLUDE (uploaded_at, record_number, jersey, school) FROM uploaded_profiles
