"""Pure ``DataFrame -> DataFrame`` operators of the analytics model."""
