"""Graph algorithms over the sequence graph, each a lazily planned DataFrame job."""
