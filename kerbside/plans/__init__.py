"""Batch jobs.

Every job is called as ``job(spark, input_dir, lake_dir=None)``: it reads the input tables, writes any output
tables to the lake and returns its result as a DataFrame.
"""
