"""hopgraph: sequence-to-graph analytics on Spark DataFrames.

Ordered histories (co-op placements, order lines, click paths) become a
weighted graph of moves between items.  The library scores items by
flow rank and PageRank, finds connected components and triangles,
and simulates or computes exactly the random walks over observed moves.
Every operator is a function from DataFrames to DataFrames, so a whole
job is one lazily planned Spark computation.
"""

__version__ = "0.1.0"
