"""Models trained on the prompt log."""
