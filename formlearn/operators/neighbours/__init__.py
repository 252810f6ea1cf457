"""Nearest-neighbour search that avoids a cross join of queries and examples.

`search` is the entry point. It deduplicates vectors and, for exact search, either broadcasts a
small example set or delegates to `partitioned`. `inverted` implements approximate search.
`tiles` co-locates queries and stored examples for both, `block` searches within a single task,
`cells` handles spatial partitioning, and `voting` converts neighbours into predictions.
"""
