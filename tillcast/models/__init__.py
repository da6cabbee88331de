"""Forecasters, model selection, metrics and saved-model handling."""
