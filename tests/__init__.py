"""Test suite for orderloom."""
