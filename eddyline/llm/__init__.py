"""Operators that prepare text for language-model training: filtering, near-duplicate and
repeated-passage removal, decontamination, scoring, token counts, search and packing."""
