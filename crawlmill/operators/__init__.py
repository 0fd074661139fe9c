"""Storage-independent analyses implemented as DataFrame transformations."""
