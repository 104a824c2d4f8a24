"""DataFrame -> DataFrame operators over event logs and messages."""
