"""Data profiling and models for the car specifications table."""
