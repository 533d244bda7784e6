SELECT
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    count(*) AS n_lines,
    sum(quantity)::BIGINT AS quantity,
    sum(total_price) AS revenue,
    count(*) FILTER (date_diff('month', invoice_date, received_at) > 0) AS late_lines,
    count(DISTINCT date_trunc('quarter', received_at)) AS n_batches
FROM {uploaded_sales}
GROUP BY ALL
