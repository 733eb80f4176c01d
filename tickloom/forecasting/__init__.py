"""Price forecasting and backtesting for multiple time series."""
