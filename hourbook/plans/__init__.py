"""Batch jobs. Each takes a session and a source, and returns its result as a DataFrame.

Unless documented otherwise, jobs include duplicate entries, skip null or malformed durations, and
do not filter entries by status.
"""
