"""Traffic analytics: attack sources, targets, origins, timing and techniques."""
