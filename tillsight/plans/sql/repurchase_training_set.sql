SELECT
    *,
    lag(invoice_date) OVER history AS prev_purchase_date,
    date_sub('day', prev_purchase_date, invoice_date) AS days_since_prev_purchase,
    lag(quantity) OVER history AS prev_quantity,
    lag(total_price) OVER history AS prev_total_price,
    lag(unique_products) OVER history AS prev_unique_products,
    count(*) OVER (PARTITION BY customer_id) AS purchase_count,
    (isodow(invoice_date) - 1)::INTEGER AS day_of_week,
    month(invoice_date)::INTEGER AS month,
    (isodow(invoice_date) > 5)::INTEGER AS is_weekend,
    lead(invoice_date) OVER history AS next_purchase_date,
    coalesce(date_sub('day', invoice_date, next_purchase_date), 999) AS days_until_next_purchase,
    (days_until_next_purchase <= 30)::INTEGER AS will_purchase_next_month
FROM {purchase_events}
WINDOW history AS (PARTITION BY customer_id ORDER BY invoice_date)
QUALIFY prev_purchase_date IS NOT NULL
