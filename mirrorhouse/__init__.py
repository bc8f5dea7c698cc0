"""Sync warehouse tables with a relational source using Apache Spark."""
