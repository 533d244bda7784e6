SELECT
    scored_at::DATE AS score_day,
    model_version,
    count(*) - count(p) AS n_faulty,
    count(*) FILTER (p < 0.3) AS n_low,
    count(*) FILTER (p >= 0.3 AND p < 0.7) AS n_moderate,
    count(*) FILTER (p >= 0.7) AS n_high,
    avg(p) AS mean_probability
FROM (SELECT DISTINCT *, if(probability BETWEEN 0 AND 1, probability, NULL) AS p FROM score_log)
GROUP BY score_day, model_version
