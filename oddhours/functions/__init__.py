"""Native Spark column expressions."""
