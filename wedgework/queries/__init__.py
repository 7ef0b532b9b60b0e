"""Built-in queries. Each takes a SparkSession and a directory of input tables.

Unless stated otherwise, *the graph* is the `graph_edges` table read as undirected, with duplicate
and reversed edges deduplicated, and with self-loops and null endpoints dropped.
"""
