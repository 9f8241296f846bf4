"""Models trained on warehouse data: recommendation, segmentation, forecasting, imputation and record linkage."""
