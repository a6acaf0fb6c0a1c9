"""Models trained on and applied to the corpus using Spark."""
