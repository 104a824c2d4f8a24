"""Writers: CSV folders, per-tick folders and single JSON array files."""
