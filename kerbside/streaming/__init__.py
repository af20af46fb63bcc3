"""Structured Streaming jobs.

They are invoked like the batch jobs. By default, each job processes all available input and returns. Rerunning it
with the same lake resumes from its checkpoint.
"""
