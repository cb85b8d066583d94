"""Test helpers: result comparison, synthetic tables and pure-Python reference implementations."""
