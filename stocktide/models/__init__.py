"""Spark MLlib models trained on the daily sales fact, and restock parameter tuning."""
