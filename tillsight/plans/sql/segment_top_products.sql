WITH reach AS (
    SELECT
        rfm_segment, stock_code, count(DISTINCT customer_id) AS buyers, sum(total_price) AS revenue
    FROM {clean_sales} JOIN {rfm_scores} USING (customer_id)
    GROUP BY rfm_segment, stock_code
)
SELECT
    rfm_segment,
    (row_number() OVER (PARTITION BY rfm_segment ORDER BY buyers DESC, revenue DESC, stock_code))
        ::INTEGER AS position,
    stock_code,
    description,
    buyers,
    revenue,
    (buyers / customers)
        / (sum(buyers) OVER (PARTITION BY stock_code) / (SELECT count(*) FROM {rfm_scores})) AS lift
FROM reach
JOIN {product_descriptions} USING (stock_code)
JOIN (SELECT rfm_segment, customers FROM {segment_distribution}) USING (rfm_segment)
QUALIFY position <= 10
