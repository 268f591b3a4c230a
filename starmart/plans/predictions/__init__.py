"""Jobs for estimation, model fitting and forecasting."""
