SELECT
    customer_id,
    date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ()) AS recency,
    count(DISTINCT invoice_no) AS frequency,
    sum(total_price)::DOUBLE AS monetary,
    sum(quantity)::BIGINT AS total_items,
    count(DISTINCT stock_code) AS unique_products,
    monetary / frequency AS avg_purchase_value,
    total_items / frequency AS avg_items_per_purchase
FROM {clean_sales}
GROUP BY customer_id
