-- needs: loaded_stats as written_rows, latest_summary
SELECT * FROM latest_summary
