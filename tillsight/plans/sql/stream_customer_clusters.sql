SELECT * EXCLUDE (distance) FROM {assign_clusters}
