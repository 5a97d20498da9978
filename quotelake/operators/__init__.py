"""DataFrame operators: normalisation, the cleaned layer and the marts."""
