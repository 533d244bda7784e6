SELECT
    customer_id,
    invoice_date,
    min(invoice_no) AS invoice_no,
    sum(quantity)::BIGINT AS quantity,
    sum(total_price)::DOUBLE AS total_price,
    count(DISTINCT stock_code) AS unique_products
FROM {clean_sales}
GROUP BY customer_id, invoice_date
