"""operators layer of marketmood."""
