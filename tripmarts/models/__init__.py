"""Models trained on staged trips."""
