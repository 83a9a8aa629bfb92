"""Column functions: integers, text, JSON payloads and wire formats."""
