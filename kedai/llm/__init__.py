"""Preparing web text for language-model training: extraction, cleaning, scoring, mixing, sharding."""
