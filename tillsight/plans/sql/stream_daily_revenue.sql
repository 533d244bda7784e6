SELECT
    invoice_date::DATE AS sale_day,
    country,
    count(*) FILTER (NOT is_late) AS n_lines,
    coalesce(sum(quantity) FILTER (NOT is_late), 0)::BIGINT AS quantity,
    coalesce(sum(total_price) FILTER (NOT is_late), 0) AS revenue,
    count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(total_price) FILTER (is_late), 0) AS late_revenue
FROM (SELECT *, received_at > invoice_date + INTERVAL 7 DAY AS is_late FROM {uploaded_sales})
GROUP BY sale_day, country
