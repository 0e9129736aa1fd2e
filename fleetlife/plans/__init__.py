"""End-to-end batch jobs. Each takes input and output locations plus job parameters, and publishes tables."""
