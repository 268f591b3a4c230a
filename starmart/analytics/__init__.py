"""Report analytics: market baskets, cohorts, trends, forecasts, risk, segments and anomalies."""
