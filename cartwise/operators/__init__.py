"""DataFrame operators: line acceptance, baskets, co-occurrence, ranking, scores, serving,
evaluation and approximate variants."""
