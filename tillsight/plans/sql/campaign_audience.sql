SELECT
    customer_id,
    cluster_id,
    row_number() OVER (
        PARTITION BY cluster_id ORDER BY expected_value DESC NULLS LAST, monetary DESC, customer_id
    ) AS position,
    expected_value,
    monetary
FROM {assign_clusters} LEFT JOIN {propensity_actions} USING (customer_id)
QUALIFY position <= count(*) OVER (PARTITION BY cluster_id) // 2
