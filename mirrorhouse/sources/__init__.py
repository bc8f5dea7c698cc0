"""Readers and writers for databases, delimited files, drop folders, the staging area and stored tables."""
