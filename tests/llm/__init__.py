"""Tests for the corpus operators. All texts, credentials and personal data are synthetic."""
