-- uses: store_days, stores
WITH pairs AS (
    SELECT unnest([mall_id, NULL]) AS mall_id, bl2_label,
           date_trunc('week', later.visit_date)::DATE AS week_start,
           later.people_in AS visits, earlier.people_in AS prior_visits
    FROM store_days later JOIN store_days earlier USING (store_code) JOIN stores USING (store_code)
    WHERE later.visit_date = earlier.visit_date + 7 AND later.people_in > 0 AND earlier.people_in > 0
      AND stores.mall_id IS NOT NULL AND bl2_label IS NOT NULL
), weeks AS (
    SELECT mall_id, bl2_label, week_start, count(*) AS n_pairs, sum(visits)::BIGINT AS visits,
           sum(prior_visits)::BIGINT AS prior_visits
    FROM pairs GROUP BY ALL
), growth AS (
    SELECT *, visits / prior_visits AS growth_factor,
           visits / prior_visits / (sum(visits) OVER own / sum(prior_visits) OVER own) AS relative_growth
    FROM weeks WINDOW own AS (PARTITION BY mall_id, week_start)
)
SELECT *, product(relative_growth) OVER (PARTITION BY mall_id, bl2_label ORDER BY week_start)
           AS trend_index
FROM growth
