"""Preparation of text for language models: quality, copies, secrets, mixing, packing."""
