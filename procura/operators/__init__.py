"""DataFrame operators: conform, standardize, resolve, check, aggregate, report."""
