"""Whole jobs: each reads the input tables of one data set and returns its result."""
