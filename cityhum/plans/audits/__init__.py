"""Data quality audits of the inputs."""
