"""Where data comes from and goes to: tables, landed files, the stored table."""
