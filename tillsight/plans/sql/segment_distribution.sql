SELECT
    rfm_segment,
    count(*) AS customers,
    count(*) / sum(count(*)) OVER () * 100 AS percentage,
    printf('%.1f%%', percentage) AS percentage_label,
    (row_number() OVER (ORDER BY count(*) DESC, rfm_segment))::INTEGER AS position
FROM {rfm_scores}
GROUP BY rfm_segment
