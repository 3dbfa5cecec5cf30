"""Warehouse layers (staging, star schema and reports) and the jobs that build them."""
