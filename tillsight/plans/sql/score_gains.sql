WITH placed AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_version ORDER BY probability DESC) - 1 AS above,
        count(*) OVER (PARTITION BY model_version) AS all_scores,
        sum(label) OVER (PARTITION BY model_version) AS all_hits
    FROM {judged_scores}
)
SELECT
    model_version,
    (above * 10 // all_scores + 1)::INTEGER AS decile,
    min(probability) AS threshold,
    count(*) AS n_scores,
    avg(label) AS repurchase_rate,
    repurchase_rate * all_scores / nullif(all_hits, 0) AS lift,
    sum(count(*)) OVER so_far / all_scores * 100 AS contacted_pct,
    sum(sum(label)) OVER so_far / nullif(all_hits, 0) * 100 AS captured_pct
FROM placed
GROUP BY model_version, decile, all_scores, all_hits
WINDOW so_far AS (PARTITION BY model_version ORDER BY min(probability) DESC)
