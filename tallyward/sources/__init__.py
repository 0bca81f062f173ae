"""Readers for the input feeds and writers for job results."""
