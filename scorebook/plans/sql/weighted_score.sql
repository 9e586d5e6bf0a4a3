-- needs: current_lines
WITH totals AS (
    SELECT season, player_id, count(*) AS gp, coalesce(sum(COLUMNS('^(pts|reb|ast|stl|blk|tov)$')), 0)::BIGINT
    FROM current_lines GROUP BY season, player_id
), rules AS (
    SELECT scheme, coalesce(COLUMNS('_weight$'), 0)::DECIMAL(19, 11) FROM scoring_rules
), scores AS (
    SELECT rule.scheme, season, player_id, gp,
           (pts * rule.pts_weight + reb * rule.reb_weight + ast * rule.ast_weight + stl * rule.stl_weight
            + blk * rule.blk_weight + tov * rule.tov_weight)::DOUBLE AS fantasy_pts
    FROM (SELECT *, unnest((SELECT list(rules) FROM rules)) AS rule FROM totals)
)
SELECT *, (rank() OVER (PARTITION BY scheme, season ORDER BY fantasy_pts DESC))::INT AS score_rank FROM scores
