"""Restartable jobs that read a source and keep output tables up to date."""
