"""DataFrame operators: validation rules, tree traversals, and skew-safe joins and sums."""
