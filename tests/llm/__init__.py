"""Tests for the corpus operators. All texts, names and credentials hardcoded in these tests are synthetic."""
