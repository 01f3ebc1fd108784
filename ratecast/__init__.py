"""ratecast: daily absence-rate forecasting as Spark DataFrame operators.

Raw attendance records become calendar-aware daily rate panels; trend,
seasonal, event and autoregressive models are fitted per series on the
executors; published tables keep frozen vintages; accuracy, diagnostics,
cross-validation, backtests and audits measure the result.
"""

__version__ = "0.1.0"
