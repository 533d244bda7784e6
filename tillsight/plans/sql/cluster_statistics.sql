SELECT
    cluster_id,
    avg(recency) AS recency,
    avg(frequency) AS frequency,
    avg(monetary) AS monetary,
    avg(total_items) AS total_items,
    avg(unique_products) AS unique_products,
    avg(avg_purchase_value) AS avg_purchase_value,
    avg(avg_items_per_purchase) AS avg_items_per_purchase,
    count(*) AS customers,
    count(*) / sum(count(*)) OVER () * 100 AS percentage
FROM {assign_clusters}
GROUP BY cluster_id
