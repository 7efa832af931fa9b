"""Column-expression helpers shared by the operators (no I/O, no actions)."""
