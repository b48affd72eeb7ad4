"""News recommendation pipeline steps, implemented as DataFrame transformations."""
