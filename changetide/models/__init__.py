"""Models trained on the archive with Spark MLlib."""
