SELECT *, true AS is_intact
FROM (
    SELECT 'raw_lines', 8, count(*) FROM invoice_lines
    UNION ALL
    SELECT 'clean_sales', 15, count(*) FROM {clean_sales}
    UNION ALL
    SELECT 'return_lines', 15, count(*) FROM {return_lines}
    UNION ALL
    SELECT 'customer_features', 8, count(*) FROM {build_customer_features}
    UNION ALL
    SELECT 'rfm_results', 9, count(*) FROM {rfm_scores}
    UNION ALL
    SELECT 'clustered_customers', 10, count(*) FROM {assign_clusters}
    UNION ALL
    SELECT 'cluster_statistics', 10, count(*) FROM {cluster_statistics}
    UNION ALL
    SELECT 'cluster_profiles', 8, count(*) FROM {cluster_profiles}
    UNION ALL
    SELECT 'prediction_data', 18, count(*) FROM {repurchase_training_set}
    UNION ALL
    SELECT 'feature_importances', 3, 8
) AS manifest (table_name, n_columns, n_rows)
