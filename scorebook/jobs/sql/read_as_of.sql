-- needs: loaded_through_march as written_rows, latest_summary
SELECT * FROM latest_summary
