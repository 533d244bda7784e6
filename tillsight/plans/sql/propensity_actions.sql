WITH latest AS (
    SELECT
        customer_id,
        score_id,
        probability,
        predicted_value,
        probability * predicted_value AS expected_value,
        if(probability < 0.3, 'Low', if(probability < 0.7, 'Moderate', 'High')) AS band,
        CASE band WHEN 'Low' THEN 'Re-engagement' WHEN 'High' THEN 'Upsell' ELSE 'Nurturing' END
            AS strategy
    FROM score_log
    WHERE customer_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND isfinite(predicted_value)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT * FROM latest LEFT JOIN {strategy_actions} USING (strategy)
