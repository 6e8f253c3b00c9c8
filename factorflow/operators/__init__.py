"""DataFrame -> DataFrame operators of the factor workload.

Operators that work per group accept `keys`: extra grouping columns (an index
code, a parameter pair) prepended to every partitioning, so several
universes or parameter sets run as one distributed plan.
"""
