"""Data-parallel training of dense networks: every step is a Spark pass over the examples."""
