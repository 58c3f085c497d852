"""End-to-end batch jobs that read inputs, publish outputs and are safe to rerun."""
