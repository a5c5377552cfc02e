"""Readers for the raw feeds and the line-layout parser."""
