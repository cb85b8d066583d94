"""Tests for the faresift package."""
