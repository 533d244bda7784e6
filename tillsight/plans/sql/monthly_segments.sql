WITH cutoffs AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(invoice_date)) + INTERVAL 1 MONTH,
        max(invoice_date),
        INTERVAL 1 MONTH
    ))::DATE AS cutoff
    FROM {clean_sales}
), features AS (
    SELECT
        cutoff,
        customer_id,
        date_sub('day', max(invoice_date), max(max(invoice_date)) OVER (PARTITION BY cutoff))
            AS recency,
        count(DISTINCT invoice_no) AS frequency,
        sum(total_price)::DOUBLE AS monetary
    FROM {clean_sales} JOIN cutoffs ON invoice_date < cutoff
    GROUP BY cutoff, customer_id
), edges AS (
    SELECT
        *,
        quantile_cont(recency::DOUBLE, [0, 0.25, 0.5, 0.75, 1]) OVER peers AS r,
        quantile_cont(frequency::DOUBLE, [0, 0.25, 0.5, 0.75, 1]) OVER peers AS f,
        quantile_cont(monetary, [0, 0.25, 0.5, 0.75, 1]) OVER peers AS m
    FROM features
    WINDOW peers AS (PARTITION BY cutoff)
)
SELECT
    customer_id, cutoff,
    4 - CASE
        WHEN list_unique(r) = 5 THEN len([e FOR e IN r[2:4] IF recency > e])
        ELSE len([e FOR e IN [r[3] / 2, r[3], r[3] * 2] IF recency > e])
    END::INTEGER AS r_quartile,
    1 + CASE
        WHEN list_unique(f) = 5 THEN len([e FOR e IN f[2:4] IF frequency > e])
        ELSE len([e FOR e IN [1, f[3], f[3] * 2] IF frequency > e])
    END::INTEGER AS f_quartile,
    1 + CASE
        WHEN list_unique(m) = 5 THEN len([e FOR e IN m[2:4] IF monetary > e])
        ELSE len([e FOR e IN [0, m[3], m[3] * 2] IF monetary > e])
    END::INTEGER AS m_quartile,
    r_quartile + f_quartile + m_quartile AS rfm_score,
    CASE
        WHEN rfm_score >= 9 THEN 'Champions'
        WHEN rfm_score >= 7 THEN 'Loyal Customers'
        WHEN rfm_score >= 5 THEN 'Potential Loyalists'
        ELSE 'At Risk'
    END AS rfm_segment
FROM edges
