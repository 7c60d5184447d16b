"""Models trained on payment data: fraud scoring, volume forecasting, customer segmentation and anomaly detection."""
