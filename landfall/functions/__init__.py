"""Column functions: strict JSON, typed JSON access, date/time text, decimals, cells."""
