SELECT
    campaign_id,
    projected.cluster_id,
    reached,
    conversions AS planned_conversions,
    ceil(greatest(if(isfinite(cost), cost, 5000), 0) / avg_purchase)::BIGINT AS needed_conversions,
    CASE WHEN reached > 0 THEN needed_conversions / reached * 100 END AS needed_conversion_pct,
    needed_conversions <= least(reached, cluster_size) AS is_attainable,
    format('${:,.2f}', revenue) AS revenue_label,
    format('${:,.2f}', profit) AS profit_label,
    format('{:.1f}%', roi_pct) AS roi_label
FROM {campaign_roi} AS projected JOIN campaigns USING (campaign_id)
WHERE cluster_size > 0
