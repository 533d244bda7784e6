SELECT
    model_version,
    count(*) FILTER (label = 1 AND probability > 0.5) AS tp,
    count(*) FILTER (label = 0 AND probability > 0.5) AS fp,
    count(*) FILTER (label = 1 AND probability <= 0.5) AS fn,
    count(*) FILTER (label = 0 AND probability <= 0.5) AS tn,
    (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM {judged_scores}
GROUP BY model_version
