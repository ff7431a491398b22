SELECT * FROM publish_analytics UNION ALL SELECT * FROM publish_analytics
