"""Readers for the landed tables, landed JSON folders and feed manifests."""
