"""Analyses as plain DataFrame-to-DataFrame functions."""
