"""Predefined queries and jobs.

A query takes a session and the folder containing the input tables, and returns a DataFrame. A job
(``run_*``) also takes an output folder and settings, and writes its results there. Queries that wrap
a job run it with default settings, writing to a scratch folder on shared storage.
"""
