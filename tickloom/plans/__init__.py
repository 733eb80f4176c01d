"""Jobs that chain operators to maintain the bronze, silver, gold and dashboard layers."""
