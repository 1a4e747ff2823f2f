"""Coach assignment, readiness and retention reports."""
