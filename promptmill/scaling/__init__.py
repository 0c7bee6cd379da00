"""Exact joins, window functions and quantiles that are resilient to data skew."""
