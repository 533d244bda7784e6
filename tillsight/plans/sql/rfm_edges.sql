WITH edges AS (
    SELECT metric, count(*) AS customers, quantile_cont(value, [0, 0.25, 0.5, 0.75, 1]) AS e
    FROM (SELECT COLUMNS('^(recency|frequency|monetary)$')::DOUBLE FROM {build_customer_features})
        UNPIVOT (value FOR metric IN (recency, frequency, monetary))
    GROUP BY metric
)
SELECT
    metric, customers, e[1] AS min_value, e[2] AS q1, e[3] AS median, e[4] AS q3, e[5] AS max_value,
    list_unique(e) < 5 AS uses_fallback
FROM edges
