"""Models trained on warehouse data: risk scoring, forecasting, segmentation and recommendations."""
