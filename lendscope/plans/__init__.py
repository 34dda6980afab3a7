"""Composed study jobs, one function per published table."""
