"""DataFrame -> DataFrame building blocks of the service."""
