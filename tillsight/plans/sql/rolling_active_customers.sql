WITH visits AS (
    SELECT
        customer_id,
        invoice_date::DATE AS visit_day,
        min(visit_day) OVER (PARTITION BY customer_id) AS first_day,
        sum(total_price) AS revenue
    FROM {clean_sales}
    GROUP BY customer_id, visit_day
), calendar AS (
    SELECT unnest(generate_series(min(visit_day), max(visit_day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM visits
)
SELECT
    sale_day,
    count(*) FILTER (visit_day = sale_day) AS buyers,
    count(*) FILTER (first_day = sale_day) AS new_customers,
    count(DISTINCT customer_id) AS active_30d,
    coalesce(sum(revenue), 0) AS revenue_30d
FROM calendar LEFT JOIN visits ON visit_day BETWEEN sale_day - 29 AND sale_day
GROUP BY sale_day
