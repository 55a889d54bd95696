"""Sketch-based approximations for queries whose exact versions would shuffle far more data."""
