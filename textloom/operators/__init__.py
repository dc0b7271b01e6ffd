"""DataFrame-to-DataFrame operators: index, co-occurrence, graph, similarity, sketches."""
