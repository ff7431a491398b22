SELECT * EXCLUDE (daily_return_tri, total_return) FROM materialize_metrics
