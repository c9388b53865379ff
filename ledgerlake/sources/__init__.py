"""Readers and writers: feed folders, CSV files and the warehouse tables."""
