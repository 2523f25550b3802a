"""Statistical models of batting: priors, forecasts, styles, similarity and anomaly detection."""
