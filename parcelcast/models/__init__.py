"""Binary classifiers trained on Spark, and model comparison utilities."""
