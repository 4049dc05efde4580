SELECT * FROM overlap_metrics
