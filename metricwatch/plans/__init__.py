"""Whole jobs that chain the operators and write every stage."""
