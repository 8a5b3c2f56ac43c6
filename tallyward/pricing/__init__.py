"""Fee and price analysis: expected prices for bill lines and selection of charges for review."""
