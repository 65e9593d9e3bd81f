"""Test suite for railtide."""
