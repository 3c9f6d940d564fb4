"""Operators that prepare training text: filtering, deduplication,
decontamination, scoring, packing and chat formatting."""
