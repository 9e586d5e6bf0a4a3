-- needs: manned_possessions
WITH ends AS (
    SELECT season, pts, unnest([attack, defence]) AS side, unnest([true, false]) AS attacks FROM manned_possessions
)
SELECT season, side.team_id AS team_id, array_to_string(side.players, ',') AS lineup,
       count(*) FILTER (attacks) AS off_possessions, sum(if(attacks, pts, 0))::BIGINT AS pts_for,
       count(*) FILTER (NOT attacks) AS def_possessions, sum(if(attacks, 0, pts))::BIGINT AS pts_against,
       100 * (pts_for / nullif(off_possessions, 0) - pts_against / nullif(def_possessions, 0)) AS net_rating
FROM ends GROUP BY season, side
