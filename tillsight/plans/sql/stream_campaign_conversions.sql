WITH purchases AS (
    SELECT customer_id, invoice_date, sum(total_price) AS total_price
    FROM {clean_sales}
    GROUP BY customer_id, invoice_date
)
SELECT c.*, min(invoice_date) AS converted_at, arg_min(total_price, invoice_date) AS purchase_value
FROM {sent_contacts} AS c
LEFT JOIN purchases AS p
    ON c.customer_id = p.customer_id
    AND invoice_date > sent_at AND invoice_date < sent_at + INTERVAL 31 DAY
GROUP BY ALL
