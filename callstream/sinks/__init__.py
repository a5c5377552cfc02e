"""Writers: folders, JDBC tables and key-value hashes, safe to retry."""
