"""Sales models for segmentation, recommendations, churn, demand and product classification."""
