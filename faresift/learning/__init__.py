"""Models trained with Spark on the captured offers and pages."""
