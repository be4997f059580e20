"""DataFrame operators: ordering, splits, ids, biases, factorization, ranking, sketches."""
