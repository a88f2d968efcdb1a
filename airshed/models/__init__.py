"""Models on Spark ML and DataFrame statistics: clusters, forecasts, classifiers."""
