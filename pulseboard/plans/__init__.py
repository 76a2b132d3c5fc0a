"""Job plans: reports composed from operators, and runnable entry points."""
