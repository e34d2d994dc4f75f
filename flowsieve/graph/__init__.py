"""Graph analytics on addresses connected by flows: attack campaigns, k-cores, likely botnets and suspicion scores."""
