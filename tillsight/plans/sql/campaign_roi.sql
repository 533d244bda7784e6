WITH markets AS (
    SELECT cluster_id, count(*) AS n, avg(avg_purchase_value) AS avg_purchase
    FROM {assign_clusters}
    GROUP BY cluster_id
), plans AS (
    SELECT * REPLACE (
        if(isfinite(cost), cost, 5000) AS cost,
        if(isfinite(conversion_pct), conversion_pct, 5) AS conversion_pct
    )
    FROM campaigns
)
SELECT
    campaign_id,
    cluster_id,
    coalesce(n, 0) AS cluster_size,
    avg_purchase,
    CASE WHEN n > 0 THEN coalesce(customers_reached, n // 2) END AS reached,
    trunc(reached * (conversion_pct / 100))::BIGINT AS conversions,
    conversions * avg_purchase AS revenue,
    revenue - cost AS profit,
    CASE WHEN cost > 0 THEN profit / cost * 100 WHEN n > 0 THEN 0 END AS roi_pct,
    CASE WHEN roi_pct > 0 THEN 'Positive' WHEN n > 0 THEN 'Negative' END AS verdict
FROM plans LEFT JOIN markets USING (cluster_id)
