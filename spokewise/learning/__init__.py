"""Machine learning on historical data: prediction, anomaly detection and clustering."""
