"""Models for scoring, segmentation and forecasting."""
