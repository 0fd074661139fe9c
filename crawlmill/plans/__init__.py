"""End-to-end jobs that read stored inputs, apply operators and write any outputs."""
