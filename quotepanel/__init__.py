"""quotepanel: a Spark-native analytics engine for daily price panels.

It turns landed per-company price lines into a clean, deduplicated daily panel,
profiles that panel, derives returns, technical indicators and next-day labels
with window functions, compares baselines with MLlib classifiers on a
time-based holdout, and reports where forecasts go wrong.

Every operator is a DataFrame-to-DataFrame function, so the whole flow stays a
lazy Spark plan that Catalyst optimises and the cluster executes.
"""

__version__ = "0.1.0"
