"""plans layer of marketmood."""
