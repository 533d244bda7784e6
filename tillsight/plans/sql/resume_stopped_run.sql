SELECT stage, reused, n_rows, coalesce(amount, 0) AS amount
FROM (
    SELECT 'clean_sales', true, count(*), sum(total_price)::DOUBLE FROM {clean_sales}
    UNION ALL
    SELECT 'return_lines', true, count(*), sum(total_price)::DOUBLE FROM {return_lines}
    UNION ALL
    SELECT 'build_customer_features', true, count(*), sum(monetary) FROM {build_customer_features}
    UNION ALL
    SELECT 'rfm_scores', false, count(*), sum(monetary) FROM {rfm_scores}
    UNION ALL
    SELECT 'repurchase_training_set', false, count(*), sum(total_price)
    FROM {repurchase_training_set}
) AS totals (stage, reused, n_rows, amount)
