WITH sold AS (
    SELECT customer_id, sum(total_price) AS gross FROM {clean_sales} GROUP BY customer_id
), cancelled AS (
    SELECT
        customer_id,
        sum(quantity::DECIMAL(19, 0) * unit_price) AS undone,
        count(DISTINCT invoice_no) AS invoices
    FROM {cancellation_lines}
    GROUP BY customer_id
)
SELECT
    customer_id,
    coalesce(gross, 0) AS gross_value,
    coalesce(undone, 0) AS cancelled_value,
    coalesce(invoices, 0) AS cancelled_invoices,
    gross_value - cancelled_value AS net_value,
    cancelled_value / gross * 100 AS cancelled_pct
FROM sold FULL JOIN cancelled USING (customer_id)
