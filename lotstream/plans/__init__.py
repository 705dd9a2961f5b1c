"""The marketplace jobs, each a pure DataFrame function plus a job over a folder of tables."""
