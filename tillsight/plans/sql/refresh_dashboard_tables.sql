SELECT
    count(*) AS customers,
    count(DISTINCT cluster_id) AS clusters,
    avg(monetary) AS avg_customer_value,
    avg(frequency) AS avg_frequency,
    printf('%,d', customers) AS customers_label,
    printf('$%.2f', avg_customer_value) AS value_label,
    printf('%.1f', avg_frequency) AS frequency_label
FROM {assign_clusters}
