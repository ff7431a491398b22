"""Restartable batch jobs that run operators against tables."""
