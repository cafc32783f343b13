"""DataFrame -> DataFrame building blocks of the workforce analyses."""
