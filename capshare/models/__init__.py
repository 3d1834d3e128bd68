"""Regression models. Spark reduces rows to small aggregates, which are solved on a single node."""
