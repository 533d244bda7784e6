SELECT
    customer_id, invoice_date, days_since_prev_purchase, prev_quantity, prev_total_price,
    prev_unique_products, purchase_count, day_of_week, month, is_weekend,
    lead(total_price) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS next_purchase_value
FROM {repurchase_training_set}
WHERE days_until_next_purchase < 999
QUALIFY next_purchase_value IS NOT NULL
