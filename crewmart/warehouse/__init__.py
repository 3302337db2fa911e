"""Warehouse layers (raw, core, mart) and the steps that load and refresh them."""
