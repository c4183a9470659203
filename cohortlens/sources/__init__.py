"""Readers for the stored tables and for CSV inputs."""
