"""Data quality checks for messages, bronze tables and models. Each returns a DataFrame."""
