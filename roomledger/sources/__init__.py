"""Readers and writers: stored tables, raw deliveries and report exports."""
