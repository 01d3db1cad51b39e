"""Ready-made jobs over athlete results and film catalogues."""
