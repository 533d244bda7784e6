WITH scaled AS (
    SELECT
        customer_id,
        'z_' || feature AS axis,
        coalesce((value - mean_value) / nullif(scale_value, 0), 0) AS z
    FROM {feature_values} LEFT JOIN feature_scaler USING (feature)
), centres AS (
    SELECT * FROM segment_centres UNPIVOT (centre FOR axis IN (COLUMNS(* EXCLUDE (cluster_id))))
), distances AS (
    SELECT customer_id, cluster_id, sqrt(sum((z - centre) ^ 2 ORDER BY axis)) AS distance
    FROM scaled JOIN centres USING (axis)
    GROUP BY ALL
)
SELECT *
FROM {build_customer_features} JOIN distances USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, cluster_id) = 1
