"""Readers and writers: the given tables, raw and processed runs, landed
payloads and pages, loose quote items, and the run-partitioned lake."""
