"""Writers for annotation results."""
