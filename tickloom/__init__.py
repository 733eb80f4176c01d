"""Trade feed analytics on PySpark: clean trades, bars, forecasts, metrics and alerts."""

__version__ = "0.1.0"
