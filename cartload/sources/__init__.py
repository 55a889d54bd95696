"""Data sources: directories of uploaded CSV and XLSX files, and table snapshots."""
