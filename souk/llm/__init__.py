"""Preparing training text: deduplication, decontamination, quality, secrets, mixing, chat and web archives."""
