"""Column expressions: tile rules, service links, checksums, run calendars and ledger filters."""
