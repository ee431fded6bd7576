"""Rating, forecasting and clustering models trained on warehouse data."""
