"""The station model and storage input/output."""
