"""Written tables: the versioned model store and the history and quarantine tables."""
