"""Output storage: exports, incrementally maintained tables and shared scratch space."""
