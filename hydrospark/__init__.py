"""hydrospark: Spark DataFrame operators and jobs for river-gauge, model-forecast,
basin and reservoir time series.

Every operator takes and returns DataFrames with explicit key, time and value
columns, so one call works over all stations at once. Jobs in
:mod:`hydrospark.plans` read the landed tables from a folder and compose the
operators; :mod:`hydrospark.streaming` holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
