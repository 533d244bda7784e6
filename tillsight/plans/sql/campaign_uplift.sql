WITH members AS (
    SELECT
        campaign_id,
        customer_id,
        if(count(DISTINCT kind) = 1, min(kind), 'mixed') AS arm,
        min(time) AS since
    FROM (
        SELECT campaign_id, customer_id, sent_at AS time, 'treated' AS kind FROM campaign_contacts
        UNION ALL
        SELECT campaign_id, customer_id, held_at, 'control' FROM campaign_holdouts
    )
    WHERE customer_id IS NOT NULL AND time IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT
        campaign_id,
        arm,
        count(DISTINCT invoice_date) AS bought,
        coalesce(sum(total_price), 0) AS spent
    FROM members
    LEFT JOIN {clean_sales} AS sales
        ON sales.customer_id = members.customer_id
        AND invoice_date > since AND invoice_date < since + INTERVAL 31 DAY
    GROUP BY campaign_id, members.customer_id, arm
), arms AS (
    SELECT
        campaign_id,
        count(*) FILTER (arm = 'treated') AS n_treated,
        count(*) FILTER (arm = 'control') AS n_control,
        count(*) FILTER (arm = 'mixed') AS n_mixed,
        count(*) FILTER (arm = 'treated' AND bought > 0) AS treated_buyers,
        count(*) FILTER (arm = 'control' AND bought > 0) AS control_buyers,
        treated_buyers / nullif(n_treated, 0) AS p,
        control_buyers / nullif(n_control, 0) AS q,
        avg(bought) FILTER (arm = 'treated') - avg(bought) FILTER (arm = 'control') AS more_bought,
        avg(spent) FILTER (arm = 'treated') - avg(spent) FILTER (arm = 'control') AS more_spent
    FROM outcomes
    GROUP BY campaign_id
)
SELECT
    * EXCLUDE (p, q, more_bought, more_spent),
    100 * (p - q) AS uplift_pct,
    100 * sqrt(p * (1 - p) / n_treated + q * (1 - q) / n_control) AS std_error_pct,
    n_treated * more_bought AS extra_purchases,
    n_treated * more_spent AS extra_revenue
FROM arms
