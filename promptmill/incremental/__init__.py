"""Tables that are updated incrementally as deliveries are merged into the log."""
