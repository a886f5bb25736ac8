"""Prediction and scoring models trained on the event table."""
