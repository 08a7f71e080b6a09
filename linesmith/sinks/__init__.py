"""Writers for job outputs, each paired with a reader that loads the output back."""
