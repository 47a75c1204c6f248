"""Writers for folders, database tables and the console."""
