"""Compositions of operators into jobs: inputs, pipeline stages, incremental runs."""
