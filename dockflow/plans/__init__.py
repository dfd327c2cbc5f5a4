"""Dataflows that build and maintain stored tables: the refresh run, incremental days, backfills."""
