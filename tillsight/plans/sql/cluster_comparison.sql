SELECT
    cluster_id,
    feature AS metric,
    avg(value) AS mean_value,
    (mean_value - min(min(value)) OVER peers)
        / nullif(max(max(value)) OVER peers - min(min(value)) OVER peers, 0) AS normalized
FROM {feature_values} JOIN {assign_clusters} USING (customer_id)
GROUP BY cluster_id, feature
WINDOW peers AS (PARTITION BY feature)
