"""Batch jobs that read from and write to locations given by the caller."""
