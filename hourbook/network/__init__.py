"""Bipartite graph of employees and billable projects, weighted by time booked.

The algorithms are iterative joins and aggregations. Each iteration is materialized to shared
storage, which keeps query plans short and limits recomputation after executor loss to one iteration.
"""
