"""DataFrame operators: line handling, parsing, analyses, top-k, sketches, CSV cleaning."""
