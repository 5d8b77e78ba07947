"""Relational, keyed, windowed and time-series operators."""
