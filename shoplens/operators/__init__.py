"""DataFrame -> DataFrame operators over the raw log and the detail table."""
