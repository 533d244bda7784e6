WITH tiers AS (
    SELECT
        cluster_id,
        customers AS size,
        printf('%.1f%%', s.percentage) AS percentage,
        CASE
            WHEN s.frequency > quantile_cont(s.frequency, 0.75) OVER () THEN 'High'
            WHEN s.frequency < quantile_cont(s.frequency, 0.25) OVER () THEN 'Low'
            ELSE 'Medium'
        END AS frequency,
        CASE
            WHEN s.monetary > quantile_cont(s.monetary, 0.75) OVER () THEN 'High'
            WHEN s.monetary < quantile_cont(s.monetary, 0.25) OVER () THEN 'Low'
            ELSE 'Medium'
        END AS spending,
        CASE
            WHEN s.recency > quantile_cont(s.recency, 0.75) OVER () THEN 'Inactive'
            WHEN s.recency < quantile_cont(s.recency, 0.25) OVER () THEN 'Recent'
            ELSE 'Moderate'
        END AS recency,
        printf('$%.2f', s.avg_purchase_value) AS avg_purchase_value
    FROM {cluster_statistics} AS s
)
SELECT
    *,
    printf('%s customers with %s purchase frequency and %s spending', recency, frequency, spending)
        AS description
FROM tiers
