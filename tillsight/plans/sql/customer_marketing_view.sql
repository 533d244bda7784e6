WITH contacts AS (
    SELECT customer_id, count(*) AS n, max(sent_at) AS last_contact_at
    FROM {sent_contacts}
    GROUP BY customer_id
)
SELECT
    customer_id, r.monetary, rfm_segment, cluster_id, s.strategy AS cluster_strategy, band,
    expected_value, coalesce(n, 0) AS n_contacts, last_contact_at
FROM {rfm_scores} AS r
JOIN {assign_clusters} USING (customer_id)
JOIN {cluster_strategies} AS s USING (cluster_id)
LEFT JOIN {propensity_actions} USING (customer_id)
LEFT JOIN contacts USING (customer_id)
