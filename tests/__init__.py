"""Tests for formlearn."""
