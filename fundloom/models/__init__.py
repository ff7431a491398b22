"""Fund models for classification, clustering, forecasting and anomaly detection."""
