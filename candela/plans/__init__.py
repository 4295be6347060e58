"""Job plans: the pipeline stages composed from operators, and the named
queries that run them over stored tables."""
