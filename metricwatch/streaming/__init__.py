"""Incremental versions of the jobs for inputs that arrive continuously."""
