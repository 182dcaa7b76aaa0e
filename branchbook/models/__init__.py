"""Models trained on the joined facts: volumes, amounts, lateness and working days."""
