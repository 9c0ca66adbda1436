"""Readers and writers for raw input files, stored tables, job outputs and scratch space."""
