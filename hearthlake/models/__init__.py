"""Models trained on the search log."""

from datetime import date

# By default, models train on records received before this date; later records are held out for evaluation.
TRAINING_END = date(2024, 4, 1)
