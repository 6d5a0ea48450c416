"""Schema definitions, input readers, feed decoding and output tables."""
