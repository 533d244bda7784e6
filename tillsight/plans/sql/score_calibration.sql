SELECT
    model_version,
    if(probability < 0.3, 'Low', if(probability < 0.7, 'Moderate', 'High')) AS band,
    count(*) AS n_scores,
    avg(probability) AS mean_probability,
    avg(label) AS repurchase_rate,
    avg((probability - label) ^ 2) AS brier
FROM {judged_scores}
GROUP BY model_version, band
