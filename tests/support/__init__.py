"""Simple, unoptimised reference implementations and test data for verifying the library."""
