"""Models trained on the Silver layer: failure forecasting, maintenance risk and site clustering."""
