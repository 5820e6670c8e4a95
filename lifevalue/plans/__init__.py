"""Whole jobs: read the extracts, chain the operators, write and report."""
