"""Scoring, training and persistence for spike detectors."""
