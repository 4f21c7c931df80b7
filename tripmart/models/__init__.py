"""Feature sets, regression models and their evaluation on Spark."""
