"""DataFrame operators: sequence generators, graph tables and orderings."""
