"""Tests for the training-data operators. All texts, identifiers and keys are synthetic."""
