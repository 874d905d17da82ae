"""Models for fraud scoring, anomaly detection, account segmentation and sales forecasting."""
