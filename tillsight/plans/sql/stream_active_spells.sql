WITH marked AS (
    SELECT
        *,
        invoice_date - INTERVAL 31 DAY
            >= lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS is_start
    FROM {clean_sales}
), numbered AS (
    SELECT
        *,
        count(*) FILTER (is_start) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS spell
    FROM marked
)
SELECT
    customer_id,
    min(invoice_date) AS started_at,
    max(invoice_date) AS ended_at,
    count(*) AS n_lines,
    sum(total_price) AS revenue,
    ended_at <= max(max(invoice_date)) OVER () - INTERVAL 31 DAY AS is_lapsed
FROM numbered
GROUP BY customer_id, spell
