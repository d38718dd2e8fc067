"""Machine learning jobs on sales data: forecasting, classification, segmentation and recommendations."""
