-- uses: covisit_edges
WITH arcs AS (
    SELECT unnest(['bl2_label', 'bl3_label']) AS category_level,
           unnest([a.bl2_label, a.bl3_label]) AS category_a,
           unnest([b.bl2_label, b.bl3_label]) AS category_b, weight
    FROM covisit_edges JOIN stores a ON src = a.store_code JOIN stores b ON dst = b.store_code
), cells AS (
    SELECT category_level, category_a, category_b, sum(weight)::BIGINT AS visits
    FROM arcs
    WHERE category_a IS NOT NULL AND category_b IS NOT NULL
    GROUP BY ALL
), lifts AS (
    SELECT *, visits * sum(visits) OVER (PARTITION BY category_level)
              / (sum(visits) OVER (PARTITION BY category_level, category_a)
                 * sum(visits) OVER (PARTITION BY category_level, category_b)) AS lift
    FROM cells
)
SELECT *, CASE WHEN lift > 1 THEN 'complementary' WHEN lift < 1 THEN 'competing'
               ELSE 'neutral' END AS relation
FROM lifts
