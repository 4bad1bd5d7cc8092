"""Writers: keyed upsert tables, append-only folders, the bar topic and JDBC tables."""
