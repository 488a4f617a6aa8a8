"""Named jobs of the library, one module per subject."""
