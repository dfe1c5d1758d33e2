"""End-to-end jobs, each of which runs one stage of the model lifecycle and records the result."""
