"""Readers and writers: the feedback tables, text feeds, splits, models and key maps."""
