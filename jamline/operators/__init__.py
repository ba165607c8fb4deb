"""Reusable ``DataFrame -> DataFrame`` transformations that tolerate data skew from high-volume sensors."""
