"""Column functions: JSON decoders and encoder, integer cells, row keys and time texts."""
