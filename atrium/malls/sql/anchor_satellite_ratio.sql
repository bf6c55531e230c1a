-- uses: stores
SELECT mall_id, count(*) FILTER (is_anchor) AS n_anchors,
       count(*) FILTER (NOT is_anchor) AS n_satellites,
       coalesce(sum(gla) FILTER (is_anchor), 0) AS anchor_gla,
       coalesce(sum(gla) FILTER (NOT is_anchor), 0) AS satellite_gla,
       n_anchors / nullif(n_satellites, 0) AS count_ratio,
       anchor_gla / nullif(satellite_gla, 0) AS gla_ratio
FROM stores
WHERE mall_id IS NOT NULL
GROUP BY mall_id
