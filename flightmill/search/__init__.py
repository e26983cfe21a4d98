"""Fielded search over flights and airplanes: persisted indexes and batch query execution."""
