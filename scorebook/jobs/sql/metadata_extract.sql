-- needs: lookup_profiles
SELECT * FROM lookup_profiles
