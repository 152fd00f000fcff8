"""Skew-resistant operators that Spark lacks, designed so that a hot key is never processed by a single task."""
