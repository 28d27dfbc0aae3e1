"""Models trained on invoice lines with Spark ML."""
