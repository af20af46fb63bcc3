"""Naive single-process reference implementations of the jobs that cannot be expressed in SQL. Tables are lists of dicts."""
