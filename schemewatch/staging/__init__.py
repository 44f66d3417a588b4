"""Staging layer: one append-only table per dataset, containing the rows of accepted sheets."""
