"""Models trained on historical shop data: classification, segmentation, recommendation, forecasting."""
