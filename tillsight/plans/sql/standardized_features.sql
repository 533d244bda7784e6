WITH scaled AS (
    SELECT
        *,
        if(
            min(value) OVER peers = max(value) OVER peers,
            0,
            (value - avg(value) OVER peers) / stddev_pop(value) OVER peers
        ) AS z
    FROM {feature_values}
    WINDOW peers AS (PARTITION BY feature)
)
SELECT
    customer_id,
    max(z) FILTER (feature = 'recency') AS z_recency,
    max(z) FILTER (feature = 'frequency') AS z_frequency,
    max(z) FILTER (feature = 'monetary') AS z_monetary,
    max(z) FILTER (feature = 'total_items') AS z_total_items,
    max(z) FILTER (feature = 'unique_products') AS z_unique_products,
    max(z) FILTER (feature = 'avg_purchase_value') AS z_avg_purchase_value,
    max(z) FILTER (feature = 'avg_items_per_purchase') AS z_avg_items_per_purchase
FROM scaled
GROUP BY customer_id
