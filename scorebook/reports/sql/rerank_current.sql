-- needs: player_stats
WITH fresh AS (
    SELECT *, (rank() OVER (ORDER BY tov_per_game NULLS FIRST))::INT AS fresh_tov_per_game,
           (rank() OVER (
               ORDER BY COLUMNS('^(?:pts|reb|ast|stl|blk|min)_per_(?:game|shot)$') DESC NULLS LAST
           ))::INT AS "fresh_\0"
    FROM player_stats
)
SELECT player_id, ingestion_date, fresh_pts_per_game AS pts_per_game_rank, fresh_reb_per_game AS reb_per_game_rank,
       fresh_ast_per_game AS ast_per_game_rank, fresh_tov_per_game AS tov_per_game_rank,
       fresh_stl_per_game AS stl_per_game_rank, fresh_blk_per_game AS blk_per_game_rank,
       fresh_min_per_game AS min_per_game_rank, fresh_pts_per_shot AS pts_per_shot_rank,
       list_sum([
           fresh_pts_per_game <> pts_per_game_rank, fresh_reb_per_game <> reb_per_game_rank,
           fresh_ast_per_game <> ast_per_game_rank, fresh_tov_per_game <> tov_per_game_rank,
           fresh_stl_per_game <> stl_per_game_rank, fresh_blk_per_game <> blk_per_game_rank,
           fresh_min_per_game <> min_per_game_rank, fresh_pts_per_shot <> pts_per_shot_rank
       ]::INT[])::INT AS stale_ranks
FROM fresh
