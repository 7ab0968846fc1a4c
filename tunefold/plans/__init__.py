"""Whole jobs: reports over the stored catalogue and the collection pipeline."""
