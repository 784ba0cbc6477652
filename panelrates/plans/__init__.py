"""Analyses and batch jobs for the mortality panel, built from the operators and models."""
