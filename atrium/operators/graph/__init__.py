"""Algorithms that process many undirected graphs in parallel.

An edge table has key columns that identify the graph, bigint endpoints ``src`` and ``dst``, and a
``weight``. It lists each edge once and has no self-loops. The algorithms read it more than once,
so it should be materialized.

Iterative algorithms first count each graph's edges. Graphs within a size threshold are solved
locally within a task, at a total cost of one shuffle; larger graphs use iterative distributed joins.
"""
