"""Type casting and validation of decoded records."""
