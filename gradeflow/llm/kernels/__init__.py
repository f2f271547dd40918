"""Kernels that process bounded batches of data within a single Spark task."""
