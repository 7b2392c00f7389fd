"""Batch jobs that read sources and write the lake and its auxiliary tables."""
