"""Feature engineering, model training and inference with Spark ML."""
