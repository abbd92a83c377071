"""Job plans: compositions of operators that read, compute and write tables."""
