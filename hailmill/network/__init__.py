"""Graph analyses with zones as nodes and travelled routes as edges.

Each analysis scans the trips once, aggregates them to one row per route, and iterates on that with
joins and aggregations. Every iteration is materialised to shared storage, so losing an executor
requires recomputing at most one iteration.
"""
