"""Models trained on lending history for prediction, segmentation, forecasting and anomaly detection."""
