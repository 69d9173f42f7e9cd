"""Readers of the delivered tables and writers of the run outputs."""
