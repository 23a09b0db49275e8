"""Readers: input tables, stored snapshot tables, CSV traces, uploads, manifests."""
