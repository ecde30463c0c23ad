"""Price, market and identity analytics over the silver history."""
