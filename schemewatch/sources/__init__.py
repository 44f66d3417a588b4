"""Data sources: the drop folder, spreadsheet and CSV files, the register and table extracts."""
