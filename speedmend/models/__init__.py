"""Statistical and machine learning alternatives to the hand-tuned filters, rules and replacement speeds."""
