"""Global and per-row model explanations."""
