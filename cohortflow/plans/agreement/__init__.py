"""Agreement metrics between simple predictions and the recorded outcome."""
