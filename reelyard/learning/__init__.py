"""Models trained on the store and graph data with Spark ML."""
