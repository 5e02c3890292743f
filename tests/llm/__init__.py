"""Tests for the corpus operators. All generated texts, URLs and vectors are synthetic."""
