"""Models trained on the data lake: asset segmentation, supply estimation, volume forecasting and anomaly scoring."""
