"""Multi-step batch jobs that write their tables to an output folder."""
