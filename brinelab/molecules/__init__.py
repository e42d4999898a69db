"""Validation of structure strings and the molecular descriptors computed from them."""
