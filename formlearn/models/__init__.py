"""Encoders and classifiers implemented as persistable `pyspark.ml` pipeline stages."""
