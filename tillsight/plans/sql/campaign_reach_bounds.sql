SELECT
    cluster_id,
    n // 10 AS min_reach,
    n // 2 AS default_reach,
    n AS max_reach,
    greatest(n // 20, 1) AS reach_step,
    count(campaign_id) AS n_campaigns,
    count(*) FILTER (customers_reached < n // 10 OR customers_reached > n) AS out_of_range
FROM (SELECT cluster_id, count(*) AS n FROM {assign_clusters} GROUP BY cluster_id)
LEFT JOIN campaigns USING (cluster_id)
GROUP BY cluster_id, n
