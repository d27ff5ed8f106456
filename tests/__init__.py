"""Tests for the fleetloom package."""
