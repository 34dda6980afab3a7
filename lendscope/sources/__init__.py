"""Readers of the study's inputs and the saved-stage store."""
