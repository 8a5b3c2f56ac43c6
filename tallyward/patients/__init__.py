"""Patient activity over time and duplicate account detection."""
