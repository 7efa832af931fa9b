"""Writers: text result folders, SQL table registration and versioned stored tables."""
