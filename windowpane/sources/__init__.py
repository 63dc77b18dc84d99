"""Message logs, landing folders, publishing and output tables."""
