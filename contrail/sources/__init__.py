"""Readers and writers: feed bodies, bronze reports and versioned tables."""
