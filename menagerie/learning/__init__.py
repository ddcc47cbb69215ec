"""Models that impute missing values and detect anomalies in the warehouse."""
