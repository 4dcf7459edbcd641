"""Models fitted to price histories: factors, neighbours, forecasts, profiles and anomalies."""
