"""Readers, decoders and encoders of the tables and wire formats."""
