"""Regression trees on daily station data: example preparation, training, evaluation and persistence."""
