"""Table operators: vault loaders, audits, sketches and graph algorithms."""
