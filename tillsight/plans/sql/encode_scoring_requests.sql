WITH encoded AS (
    SELECT DISTINCT
        request_id,
        days_since_prev_purchase,
        prev_quantity,
        if(isfinite(prev_total_price), prev_total_price, NULL) AS prev_total_price,
        prev_unique_products,
        purchase_count,
        list_position([dayname(DATE '2024-01-01' + d::INTEGER) FOR d IN range(7)], day_name) - 1
            AS day_of_week,
        list_position([monthname(make_date(2024, m, 1)) FOR m IN range(1, 13)], month_name)
            AS month,
        (day_of_week >= 5)::INTEGER AS is_weekend
    FROM scoring_requests
)
SELECT
    *,
    days_since_prev_purchase IS NOT NULL AND prev_quantity IS NOT NULL
        AND prev_total_price IS NOT NULL AND prev_unique_products IS NOT NULL
        AND purchase_count IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL AS is_valid
FROM encoded
