"""Models trained on the readings: forecasting, level classification and profile clustering."""
