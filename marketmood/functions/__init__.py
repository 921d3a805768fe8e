"""functions layer of marketmood."""
