"""sources layer of marketmood."""
