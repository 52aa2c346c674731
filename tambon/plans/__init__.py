"""The jobs, one module per area; each has DataFrame functions and run_* wrappers."""
