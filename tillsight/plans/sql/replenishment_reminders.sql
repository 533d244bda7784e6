WITH habits AS (
    SELECT
        customer_id,
        stock_code,
        count(DISTINCT invoice_date::DATE) AS days_bought,
        max(invoice_date)::DATE AS last_day,
        ceil((last_day - min(invoice_date)::DATE) / nullif(days_bought - 1, 0))::INTEGER
            AS cycle_days,
        last_day + cycle_days AS due_day
    FROM {clean_sales}
    GROUP BY customer_id, stock_code
), dated AS (
    SELECT
        *, ((SELECT max(invoice_date)::DATE FROM {clean_sales}) - due_day)::INTEGER AS days_overdue
    FROM habits
)
SELECT * FROM dated WHERE days_bought >= 3 AND days_overdue BETWEEN -7 AND cycle_days
