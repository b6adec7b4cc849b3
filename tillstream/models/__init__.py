"""Models learned from the event log."""
