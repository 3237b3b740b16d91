"""Batch and streaming readers for the order sources and the warehouse star schema."""
