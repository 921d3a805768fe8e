"""streaming layer of marketmood."""
