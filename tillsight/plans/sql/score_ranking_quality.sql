WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_version ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_version, probability) - 1) / 2 AS mid_rank,
        avg(label) OVER (PARTITION BY model_version ORDER BY probability DESC) AS hit_rate
    FROM {judged_scores}
)
SELECT
    model_version,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc,
    avg(hit_rate) FILTER (label = 1) AS average_precision
FROM ranked
GROUP BY model_version
