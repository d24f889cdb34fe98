"""Readers for source trip files and zone lookup files, and access to the cluster's file system."""
