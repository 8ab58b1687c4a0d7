"""Record-level operators: typing, conforming, normalising, auditing, events."""
