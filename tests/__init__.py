"""Test suite for tablewright."""
