-- needs: routed_notices
SELECT * EXCLUDE (size_bytes) FROM routed_notices
