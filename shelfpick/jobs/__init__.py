"""Batch jobs. Each takes paths and settings, publishes its outputs and returns what it wrote."""
