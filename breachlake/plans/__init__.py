"""The incident preset: layers, reports and jobs composed from the operators."""
