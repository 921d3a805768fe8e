"""sinks layer of marketmood."""
