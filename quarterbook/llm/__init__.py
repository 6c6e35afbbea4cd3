"""Prepare a text corpus for training language models: filter, deduplicate, sanitise, archive and tokenise it."""
