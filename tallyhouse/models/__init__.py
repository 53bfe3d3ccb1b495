"""Models for segmentation, scoring, forecasting and recommendations."""
