"""Batch jobs that update the store or publish data from it."""
