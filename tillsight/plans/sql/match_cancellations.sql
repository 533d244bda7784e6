WITH cancelled AS (
    SELECT
        invoice_no, customer_id, stock_code, invoice_date,
        sum(quantity)::BIGINT AS cancelled_quantity
    FROM {cancellation_lines}
    GROUP BY ALL
), sold AS (
    SELECT customer_id, stock_code, invoice_date AS sold_at, sum(quantity)::BIGINT AS sold_quantity
    FROM {clean_sales}
    GROUP BY ALL
)
SELECT c.*, sold_at, sold_quantity, date_sub('day', sold_at, invoice_date) AS days_after_sale
FROM cancelled AS c
ASOF LEFT JOIN sold AS s
    ON c.customer_id = s.customer_id AND c.stock_code = s.stock_code AND invoice_date >= sold_at
