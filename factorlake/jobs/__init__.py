"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the raw tables
found there and returns its result DataFrame."""
