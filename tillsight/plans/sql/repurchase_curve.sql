WITH waits AS (
    SELECT
        if(row_number() OVER history = 1, 'first', 'repeat') AS kind,
        lead(invoice_date) OVER history AS next_time,
        date_sub('day', invoice_date, coalesce(next_time, max(invoice_date) OVER ())) AS days
    FROM {purchase_events}
    WINDOW history AS (PARTITION BY customer_id ORDER BY invoice_date)
), steps AS (
    SELECT
        kind,
        days,
        (sum(count(*)) OVER (PARTITION BY kind ORDER BY days DESC))::BIGINT AS at_risk,
        count(next_time) AS repurchased,
        count(*) - count(next_time) AS censored
    FROM waits
    GROUP BY kind, days
)
SELECT *, product(1 - repurchased / at_risk) OVER (PARTITION BY kind ORDER BY days) AS survival
FROM steps
