"""Incremental versions of the bronze layer and the tournament summary."""
