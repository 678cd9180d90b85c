"""Pipelines that write tables: loading the feed, merging changes and publishing extracts."""
