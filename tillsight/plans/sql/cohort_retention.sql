WITH sales AS (
    SELECT
        *,
        date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
            AS cohort_month,
        date_diff('month', cohort_month, invoice_date) AS month_offset,
        date_diff('month', cohort_month, max(invoice_date) OVER ()) AS last_offset
    FROM {clean_sales}
), grid AS (
    SELECT
        cohort_month,
        unnest(range(last_offset + 1))::INTEGER AS month_offset,
        count(DISTINCT customer_id) AS cohort_size
    FROM sales
    GROUP BY cohort_month, last_offset
), months AS (
    SELECT
        grid.*,
        count(DISTINCT customer_id) AS active_customers,
        active_customers / cohort_size * 100 AS retention_pct,
        coalesce(sum(total_price), 0) AS revenue
    FROM grid LEFT JOIN sales USING (cohort_month, month_offset)
    GROUP BY grid.cohort_month, grid.month_offset, cohort_size
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) / cohort_size
        AS cumulative_per_customer
FROM months
