"""Shared DataFrame operators, designed to avoid data skew from hot keys."""
