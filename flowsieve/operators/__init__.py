"""DataFrame operators: cleaning steps, gold-layer reports and skew-resistant building blocks for the analyses."""
