"""Readers and writers: exports, messages, id maps, models and output tables."""
