SELECT
    cluster_id,
    count(*) AS customers,
    avg((rfm_segment = 'Champions')::INTEGER) * 100 AS champions_pct,
    avg((rfm_segment = 'Loyal Customers')::INTEGER) * 100 AS loyal_customers_pct,
    avg((rfm_segment = 'Potential Loyalists')::INTEGER) * 100 AS potential_loyalists_pct,
    avg((rfm_segment = 'At Risk')::INTEGER) * 100 AS at_risk_pct
FROM {assign_clusters} JOIN {rfm_scores} USING (customer_id)
GROUP BY cluster_id
