"""Models trained on stored features with Spark ML."""
