"""Reading tables and the raw feed; writing the warehouse."""
