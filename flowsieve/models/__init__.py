"""Models trained on labelled flows: attack and anomaly detection, clustering, label suggestion and load forecasting."""
